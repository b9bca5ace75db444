WITH /*side_totals*/
SELECT year, month, day, type_recharge, in_cnt - ze_cnt AS ecart_cnt, in_mnt - ze_mnt AS ecart_mnt,
       in_cnt, in_mnt, ze_cnt, ze_mnt
FROM side_totals
