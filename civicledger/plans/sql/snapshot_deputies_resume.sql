-- needs: deputy_history
WITH {needs}
SELECT * FROM dep_history
