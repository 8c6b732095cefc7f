-- Purchase lines copied as they are, repeats kept.
SELECT * FROM tdpur401
