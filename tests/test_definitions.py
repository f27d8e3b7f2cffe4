"""Tests that results expressible in SQL match their reference SQL definitions."""

import pytest

from erario.cli import get_commands
from erario.definitions import definitions
from erario.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from erario.plans.tables import GOLD, SILVER
from erario.sources.store import TableStore
from tests.support import assert_tables_equal, run_sql_definition

COMMANDS_WITH_SQL_DEFINITIONS = {
    name: command
    for name, command in get_commands().items()
    if name in definitions() and ".streaming." not in command.__module__
}
DASHBOARD_REPORTS = [
    name
    for name, command in COMMANDS_WITH_SQL_DEFINITIONS.items()
    if ".reports." in command.__module__ and not command.__module__.endswith(".history")
]


@pytest.mark.parametrize(
    "name",
    [
        "potential_headline",
        "linked_entity_groups",
        "check_constraints",
        "audit_revenue_reversals",
    ],
)
def test_results_match_sql_with_broadcast_joins_disabled(spark, messy, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(HOT_KEY_SETTING, 1)
    assert_tables_equal(
        COMMANDS_WITH_SQL_DEFINITIONS[name](spark, messy),
        run_sql_definition(name, messy),
    )


@pytest.mark.parametrize("name", [*SILVER, *GOLD])
def test_stored_tables_match_sql_definitions(spark, sample, built, name):
    expected = run_sql_definition(
        "funding_rules" if name == "dim_funding_source" else name, sample
    )
    assert_tables_equal(TableStore(spark, built).read(name), expected)


@pytest.mark.parametrize("name", DASHBOARD_REPORTS)
def test_reports_depend_only_on_stored_tables(spark, sample, built, name):
    assert_tables_equal(
        COMMANDS_WITH_SQL_DEFINITIONS[name](spark, built),
        run_sql_definition(name, sample),
    )
