SELECT position, avg(salary) AS mean_salary FROM employees GROUP BY ALL
