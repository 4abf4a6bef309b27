SELECT id, uri, nome, siglaPartido, uriPartido, siglaUf, idLegislatura, urlFoto, email, year, month, day,
       count(*) AS copies
FROM roster_batches
GROUP BY ALL
HAVING count(*) > 1
