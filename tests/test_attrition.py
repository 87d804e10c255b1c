import numpy as np
from pyspark.sql import functions as F
from casebook.plans import attrition, staff
from casebook.sources import read_table
from tests.oracle import assert_same


def test_split_matches_sql(spark, sf001):
    assert_same(attrition.attrition_split(spark, sf001), attrition.ATTRITION_SPLIT_SQL, sf001)


def test_split_is_exact_per_class(spark, sf001):
    got = attrition.split_frame(attrition.complete_staff(spark, sf001)).toPandas()
    for _, part in got.groupby("attrition"):
        n = len(part)
        assert (part.subset == "train").sum() == round(0.7 * n)


def test_model_laws_at_larger_scale(spark, data_root):
    model = attrition.AttritionModel(spark, f"{data_root}/sf0.1")
    table = model.fit.table()
    assert all(r["p_value"] <= 0.05 for r in table[1:])
    aics = [e["aic"] for e in model.log if e["phase"] == "stepwise"]
    assert all(b <= a + 1e-9 for a, b in zip(aics, aics[1:]))
    n_test = model.test.count()
    for r in model.cutoffs().collect():
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == n_test
        assert abs(r["auc"] - (r["sensitivity"] + r["specificity"]) / 2) < 1e-12


def test_repaired_employees_take_part(spark, sf001, tmp_path):
    """One employee's working years are taken away for the test."""
    complete = attrition.complete_staff(spark, sf001).toPandas().employee_id
    chosen = int(complete.min())
    for name in ("staff_general", "employee_survey", "manager_survey", "clock_in", "clock_out"):
        table = read_table(spark, sf001, name)
        if name == "staff_general":
            years = F.when(F.col("EmployeeID") != chosen, F.col("TotalWorkingYears"))
            table = table.withColumn("TotalWorkingYears", years)
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert attrition.complete_staff(spark, str(tmp_path)).filter(F.col("employee_id") == chosen).isEmpty()
    employees = attrition.study_employees(spark, str(tmp_path)).toPandas().set_index("employee_id")
    assert set(complete) <= set(employees.index)
    years = staff.impute_working_years(spark, str(tmp_path)).toPandas().set_index("employee_id").total_working_years
    assert employees.total_working_years[chosen] == min(years[chosen], 26)
    general = read_table(spark, sf001, "staff_general").toPandas().set_index("EmployeeID").loc[employees.index]
    for column in ("MonthlyIncome", "YearsAtCompany", "YearsSinceLastPromotion", "YearsWithCurrManager"):
        assert (employees[staff.snake(column)] == general[column].clip(upper=staff.STAFF_CAPS[column])).all()
