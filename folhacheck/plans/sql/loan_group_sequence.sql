-- Group size and position by Id within enrolment and month.
SELECT Id, Matricula, "Year", "Month",
       count(*) OVER (PARTITION BY Matricula, "Year", "Month") AS GroupSize,
       CAST(row_number() OVER (PARTITION BY Matricula, "Year", "Month" ORDER BY Id) AS INTEGER) AS Seq
FROM worker_credit
