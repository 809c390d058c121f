-- Payroll entries of enrolment WUV00000001R0001.
SELECT o.id_allowance_object, e.id_enrollment, a.code, a.name, p.object AS payment_object, b.object AS attached_to,
       o.type, o.money_2, o.datetime_1
FROM allowance_object o JOIN employee e ON o.pk = e.id_enrollment
JOIN allowance a ON a.id_allowance = o.id_allowance JOIN payment_type p ON p.id_type_payment = o.id_type_payment
JOIN payroll_object b ON b.id_object = o.id_object
WHERE e.matricula = 'WUV00000001R0001'
