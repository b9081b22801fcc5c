SELECT ID, Name, Age, City, Occupation, load_no FROM people_batches
