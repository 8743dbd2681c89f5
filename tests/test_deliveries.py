"""CSV deliveries are read by column name, whatever their layout."""

import pytest

from lendscore.sources.files import read_csv_by_name

SCHEMA = "id string, amount double, note string"


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note,extra,id,amount\n" a, ""b"" \\",x,1,2.5\n,x,2,much\n')
    (tmp_path / "loans march.csv").write_text("id,amount,note\n3,,n/a\n")
    rows = sorted(tuple(r) for r in read_csv_by_name(spark, str(tmp_path), SCHEMA).collect())
    assert rows == [("1", 2.5, ' a, "b" \\'), ("2", None, None), ("3", None, "n/a")]


def test_missing_column_is_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,x\n")
    with pytest.raises(ValueError, match="amount"):
        read_csv_by_name(spark, str(tmp_path), SCHEMA)
