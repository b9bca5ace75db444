SELECT z.msisdn, z.type_recharge AS code, c.label AS type_recharge
FROM zebra_topups z
JOIN (SELECT zebra_code, arg_min(label, rule_no) AS label FROM topup_types GROUP BY zebra_code) c
  ON z.type_recharge = c.zebra_code
