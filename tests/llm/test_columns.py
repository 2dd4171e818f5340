from itertools import accumulate

from pluvia.llm.columns import running_sums


def test_running_sums(spark):
    rows = [[], [5], list(range(64)), list(range(65)), [i * 7 % 13 for i in range(20_000)], None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, x array<int>")
    got = {r["id"]: r["sums"] for r in df.select("id", running_sums(df["x"]).alias("sums")).collect()}
    assert got == {i: None if r is None else list(accumulate(r)) for i, r in enumerate(rows)}
