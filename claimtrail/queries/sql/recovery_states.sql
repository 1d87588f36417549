-- The recovery state of each tracking status that has one.
SELECT * FROM (VALUES
    ('PENDIENTE GENERAR NC', 'Pendiente gestión CD'),
    ('PENDIENTE GENERAR OC', 'Pendiente gestión CD'),
    ('PENDIENTE SOLICTUD BONIFICACION CONTABILIDAD', 'Pendiente gestión CD'),
    ('OK ENVIADO A CONTABILIDAD', 'Gestión CD finalizada'),
    ('CD cambia motivo de F4 de recobro a merma', 'CD cambia motivo de F4 de recobro a merma'),
    (NULL, 'Diferencia entre SRX y CD')
) AS states(status, recovery_state)
