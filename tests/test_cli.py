import pytest

from forumlake.cli import main
from forumlake.directory import all_queries
from forumlake.specification import load_query_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_writes_full_result(spark, odd_dump, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "tag_lift",
            "--source",
            odd_dump,
            "--as-of",
            "2012-01-01",
            "--output",
            output,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output), odd_dump, load_query_sql(QUERIES["tag_lift"])
    )


def test_query_rejects_unsupported_option(spark, odd_dump):
    with pytest.raises(SystemExit, match="takes no"):
        main(["query", "user_sessions", "--source", odd_dump, "--as-of", "2012-01-01"])


def test_sql_accepts_camel_case_column_names(make_dump, warehouse, capsys):
    source = make_dump(
        posts=[{"id": 1, "post_type_id": "2", "owner_user_id": 7}],
        users=[{"id": 7, "user_location": "Lima"}],
    )
    statement = "SELECT concat(postType, ' from ', Location) FROM fact_posts JOIN users u ON OwnerUserId = u.Id"
    for command in (
        ["bronze", "--source", source],
        ["build", "fact_posts"],
        ["sql", "--camel-case", statement],
    ):
        main([*command, "--schema", warehouse.schema])
    assert "Answer from Lima" in capsys.readouterr().out
