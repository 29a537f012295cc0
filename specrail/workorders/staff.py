"""Joins of staff, departments and labour transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specrail.operators.joins import join_frames
from specrail.plans.job import run_job
from specrail.session import fresh_dir
from specrail.workorders.tables import table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "employees")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "departments")


def transactions_with_employee(spark: SparkSession, root: str) -> DataFrame:
    """Transactions paired with the employee who booked them (unknown or null employees left out)."""
    labor = table(spark, root, "labor_txn").select("labtransid", "wonum", "emp_id")
    emp = _emp(spark, root).select("emp_id", "name", "emp_dept_id")
    return join_frames(labor, emp, [("emp_id", "emp_id")], "inner").select(
        "labtransid", "wonum", "emp_id", "name", "emp_dept_id"
    )


def employees_and_departments(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join on department id; the department salary is kept as salary_right."""
    emp = _emp(spark, root).select("emp_id", "name", "emp_dept_id", "salary")
    return join_frames(emp, _dept(spark, root), [("emp_dept_id", "dept_id")], "full").select(
        "emp_id", "name", "emp_dept_id", "salary", "dept_name", "dept_id", "salary_right"
    )


def departments_with_matching_staff(spark: SparkSession, root: str) -> DataFrame:
    """Right join on department and salary, keeping every department."""
    emp = _emp(spark, root).select("emp_id", "name", "emp_dept_id", "salary")
    return join_frames(emp, _dept(spark, root), [("emp_dept_id", "dept_id"), ("salary", "salary")], "right").select(
        "emp_id", "name", "emp_dept_id", "salary", "dept_name", "dept_id", "salary_right"
    )


def employees_with_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Employees who booked at least one transaction, each once."""
    labor = table(spark, root, "labor_txn").select("emp_id")
    return join_frames(_emp(spark, root), labor, [("emp_id", "emp_id")], "semi")


def transactions_of_unknown_staff(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose employee is unknown (a null employee matches nothing)."""
    labor = table(spark, root, "labor_txn").select("labtransid", "wonum", "siteid", "emp_id", "laborcode", "startdate")
    return join_frames(labor, _emp(spark, root).select("emp_id"), [("emp_id", "emp_id")], "anti")


def paid_above_standard(spark: SparkSession, root: str) -> DataFrame:
    """Employees paid above their department's standard salary: an equality plus an inequality."""
    emp = _emp(spark, root).select("emp_id", "emp_dept_id", "salary")
    joined = join_frames(emp, _dept(spark, root), [("emp_dept_id", "dept_id")], "inner", condition="salary > salary_right")
    return joined.select("emp_id", "salary", "dept_name", "salary_right")


# The sample join: employees left-joined to departments on department and salary.
EMPLOYEE_DEPARTMENT_SPEC = {
    "name": "employee_department_load",
    "sources": {
        "emp": {"format": "parquet", "table": "employees"},
        "dept": {"format": "parquet", "table": "departments"},
    },
    "steps": [
        {"op": "join", "left": "emp", "right": "dept", "on": [["emp_dept_id", "dept_id"], ["salary", "salary"]],
         "how": "left", "result": "emp_dept"}
    ],
    "targets": {"emp_dept": {"frame": "emp_dept", "format": "parquet", "path": "emp_dept", "mode": "replace"}},
}


def employee_department_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the sample join as a job, write it as Parquet and read it back."""
    out = fresh_dir(spark, "employee_department_load")
    run_job(spark, EMPLOYEE_DEPARTMENT_SPEC, root, out)
    return spark.read.parquet(f"{out}/emp_dept").select(
        "emp_id", "name", "year_joined", "emp_dept_id", "gender", "salary", "dept_name", "dept_id", "salary_right"
    )


# DuckDB statements of what the jobs above return (used by the tests).

TRANSACTIONS_WITH_EMPLOYEE_SQL = """
SELECT l.labtransid, l.wonum, l.emp_id, e.name, e.emp_dept_id
FROM labor_txn l JOIN employees e ON l.emp_id = e.emp_id
"""

EMPLOYEES_AND_DEPARTMENTS_SQL = """
SELECT e.emp_id, e.name, e.emp_dept_id, e.salary, d.dept_name, d.dept_id, d.salary AS salary_right
FROM employees e FULL OUTER JOIN departments d ON e.emp_dept_id = d.dept_id
"""

DEPARTMENTS_WITH_MATCHING_STAFF_SQL = """
SELECT e.emp_id, e.name, e.emp_dept_id, e.salary, d.dept_name, d.dept_id, d.salary AS salary_right
FROM employees e RIGHT JOIN departments d ON e.emp_dept_id = d.dept_id AND e.salary = d.salary
"""

EMPLOYEES_WITH_BOOKINGS_SQL = """
SELECT * FROM employees e WHERE EXISTS (SELECT 1 FROM labor_txn l WHERE l.emp_id = e.emp_id)
"""

TRANSACTIONS_OF_UNKNOWN_STAFF_SQL = """
SELECT labtransid, wonum, siteid, emp_id, laborcode, startdate FROM labor_txn l
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = l.emp_id)
"""

PAID_ABOVE_STANDARD_SQL = """
SELECT e.emp_id, e.salary, d.dept_name, d.salary AS salary_right
FROM employees e JOIN departments d ON e.emp_dept_id = d.dept_id AND e.salary > d.salary
"""

EMPLOYEE_DEPARTMENT_LOAD_SQL = """
SELECT e.emp_id, e.name, e.year_joined, e.emp_dept_id, e.gender, e.salary, d.dept_name, d.dept_id,
       d.salary AS salary_right
FROM employees e LEFT JOIN departments d ON e.emp_dept_id = d.dept_id AND e.salary = d.salary
"""
