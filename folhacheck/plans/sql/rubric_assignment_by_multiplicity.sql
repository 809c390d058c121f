-- Rubric cleared where an enrolment has several loans in a month, default 16965 where one.
SELECT Id, Matricula, "Year", "Month", Contrato,
       CASE WHEN count(*) OVER (PARTITION BY Matricula, "Year", "Month") > 1 THEN NULL ELSE '16965' END AS Rubrica
FROM worker_credit
