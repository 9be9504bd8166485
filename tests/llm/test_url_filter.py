import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    run_sql,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows, assert_same_rows, get_executed_plan
from vulncast.llm import queries
from vulncast.llm.corpus import PAGES_SCHEMA
from vulncast.llm.url_filter import (
    RULES_SCHEMA,
    SHARD_KEYS,
    FilterCascade,
    apply_url_rules,
)
from vulncast.sources.tables import create_literal_table

# Each case is a synthetic URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://Shop.Example.COM/en/a?x=/b#c",
        "shop.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "https://www.example.com/en/a",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com/en", "example.com", "/en", "com/", "allow"),
    ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://example.com:8080/en/", "example.com:8080", "/en/", None, "allow"),
    ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
    (
        "x://É.example.net/es/a\nb://example.com/",
        "É.example.net",
        "/es/a\nb://example.com/",
        "net/es/",
        "block",
    ),
    (
        "http://" + "a." * 20_000 + "net/es/",
        "a." * 20_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("http://example.org/es/", "example.org", "/es/", None, "allow"),
    (":///es/", "", "/es/", None, "allow"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    return create_literal_table(
        spark, [(None, url, None) for url in urls], PAGES_SCHEMA
    )


def test_url_rules_on_known_examples(spark, assert_no_python):
    pages_df = with_extra_columns(
        pages(spark, [case[0] for case in CASES * 2]),
        "host",
        "path",
        "rule",
        "verdict",
        "key",
    )
    result = apply_url_rules(
        pages_df, create_literal_table(spark, queries.URL_RULES, RULES_SCHEMA)
    )
    assert_rows(result, CASES * 2, "url", "host", "path", "rule", "verdict")
    assert_extra_columns_preserved(result, "key")
    assert_no_python(result)


def test_cascade_is_exact_despite_filter_false_positives(spark):
    universe = spark.range(20_000).select(F.col("id").alias("key"))
    cascade = FilterCascade.of(
        universe.filter("key % 40 = 0"), universe, bits_per_key=4
    )
    assert len(cascade.levels) > 3
    assert_rows(
        universe.filter(cascade.contains(F.col("key"))),
        [(key,) for key in range(0, 20_000, 40)],
    )


@pytest.mark.parametrize("shard_keys", [SHARD_KEYS, 150])
def test_many_rules_match_brute_force_with_and_without_sharding(
    spark, assert_no_python, shard_keys
):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices("abcdef", k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(1500)):
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                f"http://{host}{path}",
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    expected += [(None, None, "block"), ("", None, "block")]
    pages_df = with_extra_columns(
        pages(spark, [row[0] for row in expected]),
        "rule",
        "address",
        "row",
        "key",
        "shard",
    )
    result = apply_url_rules(
        pages_df,
        create_literal_table(spark, rules, RULES_SCHEMA),
        "block",
        bits_per_key=4,
        shard_keys=shard_keys,
    )
    assert_rows(result, expected, "url", "rule", "verdict")
    assert ("Join" in get_executed_plan(result)) == (shard_keys < len(rules))
    assert_extra_columns_preserved(result, "address", "row", "key", "shard")
    assert_no_python(result)


def test_sharded_rule_list_with_large_filters(spark):
    host = F.concat(F.lit("host"), "id", F.lit(".example"))
    rules_df = (
        spark.range(0, 200_000, 2)
        .select(F.lit("block"), host, F.lit("/"))
        .toDF("verdict", "host", "path")
    )
    pages_df = spark.range(200_000).withColumn(
        "url", F.concat(F.lit("http://m."), host, F.lit("/a"))
    )
    result = apply_url_rules(pages_df, rules_df, shard_keys=40_000)
    assert_rows(
        result.groupBy(F.col("id") % 2, "verdict").count(),
        [(0, "block", 100_000), (1, "allow", 100_000)],
    )


def test_edge_case_rules_and_empty_tables(spark):
    pages_df = pages(spark, ["http://a.example", "http://b.example/"])
    rules_df = create_literal_table(
        spark,
        [("block", "A.example", None), (None, "example", "/"), ("block", None, "/")],
        RULES_SCHEMA,
    )
    assert_rows(
        apply_url_rules(pages_df, rules_df),
        [("a.example", "block"), (None, "allow")],
        "rule",
        "verdict",
    )
    assert_rows(
        apply_url_rules(pages_df, rules_df.limit(0)),
        [(None, "allow")] * 2,
        "rule",
        "verdict",
    )
    assert_rows(apply_url_rules(pages(spark, []), rules_df), [])
    with pytest.raises(PySparkException, match="Not a URL rule"):
        apply_url_rules(
            pages_df,
            create_literal_table(spark, [("deny", "example", "/")], RULES_SCHEMA),
        )


def test_query_matches_reference_sql_without_join(spark, larger_dir, tmp_path):
    for data_dir in (
        larger_dir,
        write_table(tmp_path, "pages", pages(spark, [case[0] for case in CASES])),
    ):
        result = queries.url_verdicts(spark, data_dir)
        assert not any(
            keyword in get_executed_plan(result)
            for keyword in ("Join", "Exchange", "html")
        )
        assert_same_rows(result, run_sql(queries.URL_VERDICTS_SQL, data_dir, "pages"))
