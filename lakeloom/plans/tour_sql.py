"""Reference SQL for the people jobs over tables ``people`` and ``professions``."""

PEOPLE_OVER_40_SQL = "SELECT name, age FROM people WHERE age > 40"

PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, COUNT(*) AS count FROM people GROUP BY age"

PEOPLE_AVERAGE_AGE_SQL = "SELECT AVG(age) AS avg_age FROM people"

PEOPLE_AGE_DESCRIBE_SQL = """
SELECT 'count' AS summary, CAST(COUNT(age) AS DOUBLE) AS value FROM people
UNION ALL SELECT 'mean', AVG(age) FROM people
UNION ALL SELECT 'stddev', STDDEV_SAMP(age) FROM people
UNION ALL SELECT 'min', CAST(MIN(age) AS DOUBLE) FROM people
UNION ALL SELECT 'max', CAST(MAX(age) AS DOUBLE) FROM people
"""

PEOPLE_BY_AGE_DESC_SQL = "SELECT name, age FROM people ORDER BY age DESC NULLS LAST"

PEOPLE_PROFESSIONS_SQL = """
SELECT p.name, p.age, j.profession FROM people p JOIN professions j ON p.name = j.name
"""

PEOPLE_AGE_PLUS_TEN_SQL = "SELECT name, age, CAST(age + 10 AS INTEGER) AS age_plus_10 FROM people"

PEOPLE_CSV_ROUNDTRIP_SQL = "SELECT name AS _c0, CAST(age AS VARCHAR) AS _c1 FROM people"
