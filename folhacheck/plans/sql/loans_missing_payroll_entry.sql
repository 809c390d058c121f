-- Loans of January 2025 whose enrolment has no payroll entry for the loan's rubric.
SELECT w.Id, w.Matricula, w.Rubrica, w.ValorParcela,
       CASE WHEN NOT EXISTS (SELECT 1 FROM employee e WHERE e.matricula = w.Matricula) THEN 'no enrolment' ELSE 'no entry' END AS Reason
FROM worker_credit w
WHERE w."Year" = 2025 AND w."Month" = 1 AND w.Rubrica IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employee e JOIN allowance_object o ON o.pk = e.id_enrollment
                  JOIN allowance a ON a.id_allowance = o.id_allowance
                  WHERE e.matricula = w.Matricula AND a.code = w.Rubrica)
