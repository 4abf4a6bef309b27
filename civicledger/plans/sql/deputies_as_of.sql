-- needs: deputy_history
WITH {needs}
SELECT id, nome, siglaPartido, siglaUf, urlFoto, valid_from
FROM dep_history
WHERE valid_from <= TIMESTAMPTZ '2025-03-07 12:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-03-07 12:00:00+00' < valid_to)
