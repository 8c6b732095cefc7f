-- Booking times moved exactly 3 hours later; the change time stays.
SELECT "sequencenumber", "endt" + INTERVAL 3 HOUR AS "endt", "rgdt" + INTERVAL 3 HOUR AS "rgdt",
       "stdt" + INTERVAL 3 HOUR AS "stdt", "trdt" + INTERVAL 3 HOUR AS "trdt", "timestamp"
FROM bptmm120
