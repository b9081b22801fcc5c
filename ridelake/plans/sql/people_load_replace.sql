SELECT ID, Name, Age, City, Occupation FROM people_batches WHERE load_no = 1
