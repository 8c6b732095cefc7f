-- The bookings table exactly as stored.
SELECT * FROM bptmm120
