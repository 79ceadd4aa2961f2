-- uses: gold_fact_transactions, icd_hierarchy_closure
SELECT ancestor_url AS node_url, ancestor_code AS node_code, count(*) AS charge_lines,
       count(DISTINCT fk_patientid) AS patients, coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS charged,
       coalesce(sum(paidamount::DECIMAL(18, 2)), 0)::DOUBLE AS paid
FROM gold_fact_transactions
JOIN (SELECT DISTINCT ancestor_url, ancestor_code, descendant_code FROM icd_hierarchy_closure)
    ON descendant_code = icdcode
GROUP BY ALL
