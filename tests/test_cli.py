import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.made_up import make_line, add_row_positions, write_csv, write_table
from tillstar.catalog import jobs
from tillstar.cli import main
from tillstar.schema import CELL_COLUMNS, STAR_COLUMNS
from tillstar.sources.warehouse import Warehouse


def test_refresh_merge_query_and_report(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    warehouse_dir = str(tmp_path / "warehouse")
    run_cli(
        "refresh",
        write_csv(tmp_path / "april.csv", [make_line(), make_line()]),
        warehouse_dir,
    )
    assert json.loads(run_cli("status", warehouse_dir))["rows"] == 2
    assert (
        json.loads(
            run_cli(
                "merge",
                write_csv(tmp_path / "may.csv", [make_line(sku="B")]),
                warehouse_dir,
            )
        )["products"]
        == 1
    )
    result = json.loads(
        run_cli(
            "query", warehouse_dir, "SELECT product_id, sku FROM products ORDER BY 1"
        )
    )
    assert result["rows"] == [["1", "SKU-1"], ["2", "B"]]

    unused_paths = set(run_cli("compact", warehouse_dir, "sales").splitlines())
    active_paths = {
        name: Warehouse(spark, warehouse_dir).paths(name) for name in STAR_COLUMNS
    }
    assert len(active_paths["sales"]) == 1
    assert unused_paths == set(
        map(str, tmp_path.glob("warehouse/tables/*"))
    ).difference(*active_paths.values())

    run_cli(
        "run",
        "year_over_year_by_sku",
        warehouse_dir,
        "--set",
        "year=2024",
        "--output",
        str(tmp_path / "report"),
    )
    assert pq.read_table(tmp_path / "report")["revenue_2024"].to_pylist() == [100, 100]


def test_watch_and_stream_exit_after_processing_available_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_csv(tmp_path / "landing" / "april.csv", [make_line()])
    (tmp_path / "lines").mkdir()
    write_table(
        tmp_path / "lines" / "april.parquet",
        "raw_sales",
        add_row_positions([make_line()]),
    )
    assert main(["watch", str(tmp_path / "landing"), warehouse.folder.location]) == 0
    assert (
        main(
            [
                "stream",
                str(tmp_path / "lines"),
                warehouse.folder.location,
                "--job",
                "current-stock",
            ]
        )
        == 0
    )
    assert (
        warehouse.table("sales").count()
        == warehouse.table("current_stock").count()
        == 1
    )


def test_profile_shows_types_and_quartiles(spark, tmp_path, capsys):
    assert (
        main(
            [
                "profile",
                write_csv(
                    tmp_path / "export.csv", [make_line(qty=qty) for qty in "1234"]
                ),
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "integer" in output and "1.75" in output


def test_invalid_input_prints_error_and_exits_nonzero(
    spark, tmp_path, sample_dir, capsys
):
    invalid_export = write_csv(tmp_path / "bad.csv", [], header=CELL_COLUMNS[1:])
    error_cases = {
        "Missing: transaction_date": ["refresh", invalid_export, str(tmp_path)],
        "Only SELECT": ["query", sample_dir, "DELETE FROM sales"],
        "no job": ["run", "nothing", sample_dir],
        "no parameter": ["run", "table_preview", sample_dir, "--set", "colour=red"],
    }
    for message, args in error_cases.items():
        assert main(args) == 1
        assert message in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(jobs())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in readme] == []
