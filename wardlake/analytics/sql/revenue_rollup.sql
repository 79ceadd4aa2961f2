-- uses: gold_fact_transactions, gold_dim_department
WITH totals AS (
    SELECT (3 - grouping(datasource) - grouping(fk_deptid) - grouping(service_month))::INT AS rollup_level,
           datasource, fk_deptid, service_month, count(*) AS charge_lines, count(DISTINCT fk_patientid) AS patients,
           coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS charged,
           coalesce(sum(paidamount::DECIMAL(18, 2)), 0)::DOUBLE AS paid
    FROM (SELECT *, date_trunc('month', servicedate)::DATE AS service_month FROM gold_fact_transactions)
    GROUP BY ROLLUP (datasource, fk_deptid, service_month)
    HAVING count(*) > 0
)
SELECT rollup_level, datasource, fk_deptid, service_month,
       (SELECT min(name) FROM gold_dim_department WHERE dept_id = fk_deptid) AS department_name,
       charge_lines, patients, charged, paid
FROM totals
