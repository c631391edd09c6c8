from __future__ import annotations

from tablegate.operators import graph, subset
from tablegate.runtime import materialize
from tests.helpers import (
    executed_plan,
    create_df,
    collect_sorted,
    get_plan_metrics,
    override_conf,
)


def test_sheet_cells_are_filtered_before_shuffle(spark, catalog):
    cells = spark.range(0, 100_000, 1, 4).selectExpr(
        "id DIV 100 AS submission_id",
        "'sites' AS sheet_name",
        "id % 100 + 1 AS row_no",
        "string(id) AS cell_text",
    )
    selected_rows = spark.range(3).selectExpr(
        "id AS submission_id", "'sites' AS table_name", "5L AS row_no"
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_cells = subset.filter_sheet_cells(cells, catalog, selected_rows)
        assert (
            sum(get_plan_metrics(filtered_cells, "Exchange", "shuffleRecordsWritten"))
            < 100
        )
    assert sorted(int(row.cell_text) for row in filtered_cells.collect()) == [
        0,
        4,
        100,
        104,
        200,
        204,
    ]


def test_graph_traversal_never_broadcasts_nodes(spark, monkeypatch):
    plans = []

    def materialize_spy(df, into):
        plans.append(executed_plan(df))
        return materialize(df, into=into)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = create_df(spark, "child bigint, parent bigint", [(2, 1), (3, 2), (9, 8)])
    assert collect_sorted(
        graph.find_reachable_nodes(
            create_df(spark, "node bigint", [(1,)]), edges, upward=False
        )
    ) == [(1,), (2,), (3,)]
    assert len(plans) == 4 and not any("Broadcast" in plan for plan in plans)
