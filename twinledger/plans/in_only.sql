WITH /*conformed*/
SELECT * FROM in_conformed EXCEPT SELECT * FROM zebra_conformed
