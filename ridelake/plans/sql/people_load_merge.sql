SELECT ID, Name, Age, City, Occupation
FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY Name NULLS FIRST, Age NULLS FIRST, City NULLS FIRST,
                                                         Occupation NULLS FIRST) AS rn
  FROM (SELECT *, max(load_no) OVER (PARTITION BY ID) AS last_load FROM people_batches)
  WHERE load_no = last_load
)
WHERE rn = 1
