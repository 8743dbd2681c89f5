"""The portfolio on past days equals a scoring run over the messages reported by then."""

from datetime import date

import pytest

from lendscore.queries import serviced
from lendscore.reference_sql import reference_sql
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

DAYS = (date(2018, 12, 31), date(2019, 3, 17), date(2019, 8, 31), date(2021, 1, 1), date(2019, 3, 17))
FIRST = """SELECT DISTINCT ON (update_id) * FROM read_parquet('{path}') ORDER BY update_id, received_at NULLS FIRST, loan_id NULLS FIRST,
reported_at NULLS FIRST, loan_status NULLS FIRST, payment_amount NULLS FIRST, total_payment_received NULLS FIRST, next_payment_date NULLS FIRST"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_equal_runs_over_the_messages_until_then(spark, data_root, folder):
    data, want = f"{data_root}/{folder}", []
    for day in set(DAYS):
        con = duck(data)
        first = FIRST.format(path=f"{data}/status_updates.parquet")
        con.execute(f"CREATE OR REPLACE VIEW status_updates AS SELECT * FROM ({first}) WHERE reported_at::DATE <= DATE '{day}'")
        scores = reference_sql("scores_after_messages")
        want += rows_of_duck(con, f"SELECT DATE '{day}', coalesce(loan_final_grade, 'unscored'), count(*), avg(loan_score) FROM ({scores}) GROUP BY ALL")
    ok, message = same_rows(rows_of_spark(serviced.portfolio_history(spark, data, DAYS)), want)
    assert ok, message
