WITH /*conformed*/
SELECT * FROM zebra_conformed EXCEPT SELECT * FROM in_conformed
