"""Tests for the command-line interface."""

import pytest

from tests.support import assert_same_rows, collect_tuples
from tillstar.cli import COMMANDS, main
from tillstar.schemas import FACT_INVOICES
from tillstar.sources.table import Table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_ad_hoc_sql(sample_shop, capsys):
    main(["sql", sample_shop, "SELECT max(day_name) AS last_by_name FROM dim_date"])
    assert "Wednesday" in capsys.readouterr().out


def test_compact_and_history_commands_after_load(spark, tricky_shop, output, capsys):
    main(["daily_warehouse_load", tricky_shop, "--output", output, "--retries", "0"])
    fact_table = Table(spark, output, FACT_INVOICES)
    loaded_rows = collect_tuples(fact_table.read())
    main(["compact", output])
    assert len(fact_table.paths()) == 1
    assert_same_rows(fact_table.read().collect(), loaded_rows)
    capsys.readouterr()
    main(["history", output, "fact_invoices"])
    assert f"|{len(loaded_rows)}" in capsys.readouterr().out
