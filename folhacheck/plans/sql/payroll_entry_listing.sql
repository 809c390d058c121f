-- Payroll entries adjusted since 2024-01-01 with enrolment, employee, payment-kind label, rubric and inclusion flag.
SELECT o.id_allowance_object, e.matricula, e.id_enrollment, e.enrollment_code, e.name_first,
       CASE p.object
         WHEN 'CONTRA_CHEQUE' THEN 'Salário Mensal' WHEN 'CONTRA_CHEQUE_RETROATIVO' THEN 'Salário Mensal'
         WHEN 'CONTRA_CHEQUE_INTERMITENTE' THEN 'Salário Mensal' WHEN 'AUXILIO_MANUTENCAO_RELIGIOSO' THEN 'Salário Mensal'
         WHEN 'FERIAS' THEN 'Férias' WHEN 'DESCANSO_ANUAL_RELIGIOSO' THEN 'Férias'
         WHEN 'RESCISAO' THEN 'Rescisão' WHEN 'AJUSTE_FINAL_RELIGIOSO' THEN 'Rescisão'
         WHEN 'DECIMO_TERCEIRO' THEN 'Décimo Terceiro' WHEN 'ADIANTAMENTO' THEN 'Ajuda de Custo'
         WHEN 'RPA' THEN 'RPS' WHEN 'ADIANTAMENTO_SALARIO' THEN 'Adiantamento Salário'
         WHEN 'Reembolso_Despesa_Viagem' THEN 'Reembolso viagem' WHEN 'MOBILIDADE' THEN 'Mobilidade'
       END AS tipo_pagamento,
       coalesce(a.code, '') || '-' || coalesce(a.name, '') AS verba,
       CASE WHEN o.type = 0 THEN 'Exclusão' ELSE 'Inclusão' END AS inc_exc,
       o.money_1 AS referencia, o.money_2 AS value, o.datetime_1 AS data_reajuste, o.char_1 AS fixado_por
FROM allowance_object o JOIN allowance a ON a.id_allowance = o.id_allowance
JOIN employee e ON o.pk = e.id_enrollment JOIN payment_type p ON p.id_type_payment = o.id_type_payment
WHERE o.datetime_1 >= TIMESTAMP '2024-01-01 00:00:00'
