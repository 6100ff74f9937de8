-- Every line of the people file as a message, unchanged.
SELECT value FROM person_lines
