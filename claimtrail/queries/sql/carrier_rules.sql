-- The carrier rules; the highest number that matches wins.
SELECT * FROM (VALUES
    (1, 'depr', 'Deprisa'), (2, 'servien', 'Servientrega'), (3, 'rotterdan|roterdan', 'Rotterdan'),
    (4, 'linio', 'Linio'), (5, 'tcc', 'Tcc'), (6, 'aldia', 'Aldia'), (7, 'logysto|vueltap', 'Logysto'),
    (8, 'empresari', 'Empresariales'), (9, 'teclogi', 'Teclogi'),
    (10, 'agil cargo|a.cargo', 'Agil cargo'), (11, 'mensajer', 'Mensajeros'), (12, 'exxe', 'Exxe'),
    (13, 'integra', 'Integra'), (14, 'corona', 'Corona')
) AS rules(rule_number, pattern, carrier)
