WITH rows AS (
  SELECT ID, load_no, Name, Age, City, Occupation
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ID, load_no ORDER BY Name NULLS FIRST, Age NULLS FIRST,
                                                                  City NULLS FIRST, Occupation NULLS FIRST) AS rn
    FROM people_batches
  )
  WHERE rn = 1
), flagged AS (
  SELECT *,
    lag(load_no) OVER w IS NULL
    OR NOT (Name IS NOT DISTINCT FROM lag(Name) OVER w AND Age IS NOT DISTINCT FROM lag(Age) OVER w
            AND City IS NOT DISTINCT FROM lag(City) OVER w
            AND Occupation IS NOT DISTINCT FROM lag(Occupation) OVER w) AS is_start
  FROM rows
  WINDOW w AS (PARTITION BY ID ORDER BY load_no)
), starts AS (
  SELECT * FROM flagged WHERE is_start
)
SELECT ID, Name, Age, City, Occupation, load_no AS valid_from,
  lead(load_no) OVER (PARTITION BY ID ORDER BY load_no) AS valid_to,
  lead(load_no) OVER (PARTITION BY ID ORDER BY load_no) IS NULL AS is_current
FROM starts
