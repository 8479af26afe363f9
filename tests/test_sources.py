"""Delimited source readers on small made-up files."""
import random

from altimark.sources.delimited import read_records
from altimark.sources.raw import (
    RESULTS_SCHEMA,
    TEMPERATURE_SCHEMA,
    read_gazetteer_csv,
    read_results_csv,
    read_temperatures_csv,
)


def test_results_csv(spark, tmp_path):
    path = tmp_path / "results.csv"
    # Made-up lines; the third has one field too many and is dropped.
    path.write_text(
        "Competitor;Event;Mark;Venue;Date;Nat;Sex;DOB;Rank;Wind;Pos;Results Score\n"
        "Sam Ode;100 Metres;10.00;Sacramento, CA (USA);2019-07-06;USA;male;;1;1.2;1;\n"
        '"Lee; Van";Long Jump;8.00;Roma (ITA);2021-06-10;ITA;male;;x;;1;1100\n'
        "Too;Many;Fields;a;b;c;d;e;1;2;3;4;5\n",
        encoding="utf-8",
    )
    df, left_out = read_results_csv(spark, str(path))
    assert left_out.count() == 1
    assert df.columns == [f.name for f in RESULTS_SCHEMA.fields]
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["competitor"] for r in rows] == ["Sam Ode", "Lee; Van"]
    assert rows[0]["wind"] == 1.2 and rows[1]["rank"] is None and rows[1]["results_score"] == 1100.0
    assert [r["line_no"] for r in rows] == [1, 2]


def test_gazetteer_and_temperature_csv(spark, tmp_path):
    gaz = tmp_path / "cities.txt"
    fields = ["7", "Zürich", "Zurich", "", "47.37", "8.54", "P", "PPLA", "CH", "", "", "", "", "", "341730",
              "", "408", "", "2020-01-01"]
    gaz.write_bytes((",".join(fields) + "\n").encode("latin-1"))
    g = read_gazetteer_csv(spark, str(gaz)).first()
    assert (g["geonameid"], g["name"], g["elevation"], g["country_code"]) == (7, "Zürich", "408", "CH")

    temps = tmp_path / "temps.csv"
    temps.write_text("Region,Country,State,City,Month,Day,Year,AvgTemperature\n"
                     "Europe,Italy,,Rome,6,1,2020,77.5\nEurope,Italy,,Rome,13,1,200,-99\n")
    t = read_temperatures_csv(spark, str(temps))
    assert t.columns == [f.name for f in TEMPERATURE_SCHEMA.fields]
    assert sorted((r["month"], r["avg_temperature"]) for r in t.collect()) == [(6, 77.5), (13, -99.0)]


def test_records_with_line_breaks_across_splits(spark, tmp_path):
    """Made-up names with quotes, separators and line breaks, in files cut into very small splits."""
    rng = random.Random(1)
    names = ["".join(rng.choice('ab;"\n\r é,') for _ in range(rng.randint(0, 60))) for _ in range(300)]
    lines = ["Competitor;Event"] + ['"{}";x'.format(n.replace('"', '""')) for n in names]
    for part, at in enumerate(range(0, len(lines), 100)):
        (tmp_path / f"part-{part}.csv").write_bytes("".join(f"{x}\n" for x in lines[at : at + 100]).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        rows, left_out = read_results_csv(spark, str(tmp_path))
        got = {r.line_no: r.competitor for r in rows.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {i: n or None for i, n in enumerate(names, 1)} and left_out.count() == 0


def test_lines_without_breaks_are_not_joined(spark, tmp_path):
    """Only records with line breaks may need other lines; joining all would copy the whole file to disk."""
    (tmp_path / "lines.csv").write_text('a;b\n"c\nd";e\nf;g\n')
    records = read_records(spark, str(tmp_path / "lines.csv"))
    assert "LeftOuter" not in records._jdf.queryExecution().optimizedPlan().toString()
    assert [r.record for r in records.orderBy("line").collect()] == ["a;b", '"c\nd";e', "f;g"]
