"""The command line lists queries, prints reference SQL and writes results."""

from airshed.__main__ import main, query_names
from conftest import sf_dir


def test_list_and_sql(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "aqi_transform" in names and "band_interpolate" in names
    assert names == query_names()
    assert main(["sql", "top_polluted_cities"]) == 0
    assert "LIMIT 10" in capsys.readouterr().out
    assert main(["sql", "no_such_query"]) == 1


def test_run_writes_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "hourly_city_means", sf_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_load_appends_one_path(spark, tmp_path):
    row = ('{"city":"A","country":"GB","parameter":"pm25","value":12,"date":{"utc":"2025-03-10T00:00:00.000Z"},'
           '"zone":{"b":[1,null]},"note":"x \\u00e9","level":3,"gone":null}')
    (tmp_path / "up.ndjson").write_text(f"{row}\n{row.split(',\"zone')[0]}}}\nbroken\n")
    out = str(tmp_path / "out")
    for _ in range(2):
        assert main(["load", str(tmp_path / "up.ndjson"), out, "--format", "orc", "--option", "compression=zlib"]) == 0
    rows = spark.read.orc(out).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 1, 2, 2] and {r.pm25_aqi for r in rows} == {50.0}
    assert rows[0].file_path.endswith("up.ndjson")
    assert [tuple(f) for f in rows[0].other_fields] == [
        ("gone", None), ("level", "3"), ("note", "x \u00e9"), ("zone", '{"b":[1,null]}')]
    assert rows[2].other_fields == []
    assert any(f.name.endswith(".zlib.orc") for f in (tmp_path / "out").iterdir())
