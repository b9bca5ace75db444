SELECT formule, regexp_replace(formule, '^(HYBRIDE-|POSTPAID-|PREPAID-)', '') AS stripped FROM zebra_topups
