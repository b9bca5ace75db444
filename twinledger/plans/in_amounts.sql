SELECT montant, CAST(montant AS DOUBLE) AS montant_double FROM in_topups
