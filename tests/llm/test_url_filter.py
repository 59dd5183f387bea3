import random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, get_physical_plan
from wardbook.llm.digest_array import DigestArray
from wardbook.llm.queries import URL_RULES, url_verdicts
from wardbook.llm.url_filter import filter_urls

RULES_SCHEMA = "verdict string, host string, path string"
DEEPLY_NESTED_HOST = "a." * 20_000 + "net"

# Synthetic URLs mapped to their expected (host, path, rule, blocklist entry, verdict).
CASES = {
    "http://A.Example.NET/en/X?q=1": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        None,
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", None, "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", None, "block"),
    "http://example.net": ("example.net", "", None, None, "allow"),
    "http://example.net?to=/en/": ("example.net", "", None, None, "allow"),
    "http://planet/": ("planet", "/", None, None, "allow"),
    "x://net/#://example.net/en/": ("net", "/", "net/", None, "block"),
    "http://example.com/de": ("example.com", "/de", None, None, "allow"),
    "http://Ü.example.com/de/\n": (
        "Ü.example.com",
        "/de/\n",
        "example.com/de/",
        None,
        "block",
    ),
    "http://m.bad.example/x": ("m.bad.example", "/x", None, "bad.example", "block"),
    "http://me@bad.example.:80/": (
        "me@bad.example.:80",
        "/",
        None,
        "bad.example",
        "block",
    ),
    "http://notbad.example/": ("notbad.example", "/", None, None, "allow"),
    "http://bad.example.org/fr/": (
        "bad.example.org",
        "/fr/",
        "org/fr/",
        "bad.example.org",
        "allow",
    ),
    "http://one.example/A b": ("one.example", "/A b", None, "one.example/A b", "block"),
    "http://one.example/A bc": ("one.example", "/A bc", None, None, "allow"),
    "http://tie.example": ("tie.example", "", "tie.example", None, "block"),
    f"http://{DEEPLY_NESTED_HOST}/": (DEEPLY_NESTED_HOST, "/", "net/", None, "block"),
    "example.net/en/": ("", "", None, None, "allow"),
    "": ("", "", None, None, "allow"),
    None: ("", "", None, None, "allow"),
}


@pytest.mark.parametrize("max_mapped_bytes", [1 << 20, 0], ids=["mapped", "sharded"])
def test_verdicts(spark, max_mapped_bytes):
    edge_case_rules = [
        ("allow", "tie.example", None),
        ("block", "TIE.example", ""),
        (None, "planet", "/"),
    ]
    rules_df = spark.createDataFrame(
        [*URL_RULES, URL_RULES[0], *edge_case_rules, ("block", None, "")], RULES_SCHEMA
    )
    entries = [
        "BAD.example",
        "bad.example",
        "bad.example.org",
        "One.example/A b",
        "",
        None,
    ]
    entries += [f"site{n}.example" for n in range(5_000)]
    blocklist_df = spark.createDataFrame(
        [(entry,) for entry in entries], "entry string"
    )
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in [*CASES, None]], "url string, host int, asked int"
    )
    result_df = filter_urls(pages_df, rules_df, blocklist_df, max_mapped_bytes)
    rows = result_df.select(
        "url", "asked", "host", "path", "rule", "blocklist_entry", "verdict"
    ).collect()
    assert len(rows) == len(CASES) + 1 and {row.asked for row in rows} == {2}
    assert {row.url: row[2:] for row in rows} == CASES
    assert ("Exchange" in get_physical_plan(result_df)) == (max_mapped_bytes == 0)


@pytest.mark.parametrize(
    ("urls", "rules"), [([("http://a.net/",)], []), ([], URL_RULES)]
)
def test_empty_rules_allow_all_and_empty_pages_return_no_rows(spark, urls, rules):
    result_df = filter_urls(
        spark.createDataFrame(urls, "url string"),
        spark.createDataFrame(list(rules), RULES_SCHEMA),
        spark.createDataFrame([], "entry string"),
    )
    assert [row.verdict for row in result_df.collect()] == ["allow"] * len(urls)


def compute_expected_verdict(host: str, path: str, entries: list[str]) -> dict:
    def matches_domain(domain: str) -> bool:
        return host == domain or host.endswith(f".{domain}")

    matching_rules = {
        domain + path_prefix: verdict
        for verdict, domain, path_prefix in URL_RULES
        if matches_domain(domain) and path.startswith(path_prefix)
    }
    matching_entries = [
        entry for entry in entries if entry == host + path or matches_domain(entry)
    ]
    rule, entry = (
        max(matches, key=len, default=None)
        for matches in (matching_rules, matching_entries)
    )
    verdict = matching_rules.get(rule, "block" if entry else "allow")
    return dict(host=host, path=path, rule=rule, blocklist_entry=entry, verdict=verdict)


@pytest.mark.parametrize(
    ("max_mapped_bytes", "listed"), [(1 << 20, 60), (0, 60), (0, 1)]
)
def test_random_url_verdicts_match_brute_force(spark, max_mapped_bytes, listed):
    rng = random.Random(listed)

    def generate_url_parts() -> tuple[str, str]:
        labels = rng.choices(
            ["example", "myexample", "net", *"abcdeü"], k=rng.randint(1, 3)
        )
        host = ".".join([*labels, rng.choice(["com", "net", "org", "test"])])
        return host, rng.choice(["", "/", "/en/", "/en", "/de/x", "/fr/", "/FR/"])

    entries = [
        *(generate_url_parts()[0] for _ in range(listed)),
        *("".join(generate_url_parts()) for _ in range(listed)),
    ]
    url_parts = [generate_url_parts() for _ in range(2_000)]
    result_df = filter_urls(
        spark.createDataFrame(
            [(f"http://{host}{path}?q",) for host, path in url_parts], ["url"]
        ),
        spark.createDataFrame(list(URL_RULES), RULES_SCHEMA),
        spark.createDataFrame([(entry,) for entry in entries], "entry string"),
        max_mapped_bytes,
    )
    assert_same_rows(
        result_df.drop("url"),
        [compute_expected_verdict(*parts, entries) for parts in url_parts],
    )


def test_url_verdicts_reads_blocklist_from_files_and_table(spark, tmp_path):
    lines = [
        "# a.test",
        "0.0.0.0 b.test\tc.test # d.test",
        "",
        "https://e.test/x?q#f",
        "F.test",
    ]
    (tmp_path / "hosts").write_text("\r\n".join(lines))
    pages = [
        (page_id, f"http://{name}.test/x") for page_id, name in enumerate("abcdefg")
    ]
    tables = {
        "pages": spark.createDataFrame(pages, "page_id long, url string"),
        "blocklist": spark.createDataFrame([("g.test", 1)], "entry string, source int"),
    }
    rows = url_verdicts(spark, tables, blocklist_files=str(tmp_path)).collect()
    assert {row.host[0] for row in rows if row.verdict == "block"} == set("bcefg")


def test_digest_collisions_are_resolved_by_string_comparison(tmp_path):
    digest_table = pa.table({"digest": [-5, 7, 7, 7], "entry": ["a", "b", "c", "d"]})
    (tmp_path / "set").write_bytes(DigestArray.file_content(digest_table))
    lookup_keys = pa.array(["a", "d", "c", "e", "a", "z"])
    digests = np.array([-5, 7, 7, 7, -9, 8])
    found = DigestArray.mapped(str(tmp_path / "set")).holds(lookup_keys, digests)
    assert found.tolist() == [True, True, True, False, False, False]
