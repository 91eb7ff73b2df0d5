SELECT DISTINCT cst_gender, gen, new_gender FROM customer_join
ORDER BY cst_gender ASC NULLS FIRST, gen ASC NULLS FIRST
