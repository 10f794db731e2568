"""Test line parsing with table-driven cases and a token-by-token reference parser.

All input lines, including the corrupted ones, are synthetic.
"""

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from cogledger.functions.numbers import number, floor_div
from cogledger.model import ALIASES, TAXONOMY
from cogledger.operators import parsing
from tests.odd_tables import MARKERS
from tests.support import DATE, make_df, lines, tuples

LOG_LINE_PREFIX = "00:00:01.00: ;x;player;"

# Maps tokens to expected output: type/subtype/name/value for a fact, !reason for a rejection.
LOG_TOKEN_CASES = {
    "SOLID;;INPUT;;a:1": ["SOLID/INPUT/a/1"],
    "SOLID;INPUT;a:;:2": ["SOLID/INPUT/a/", "SOLID/INPUT//2"],
    "SOLID;INPUT;a:1;a:1": ["SOLID/INPUT/a/1"] * 2,
    "SOLID;INPUT;FLUID;a:1": ["FLUID/INPUT/a/1"],
    "KILLS;OUTPUT;ROCKETS;EVOLUTION;INPUT": ["EVOLUTION/OUTPUT/EVOLUTION/INPUT"],
    "UNLOCKED;SOLID;a": ["!no_subtype"],
    "UNLOCKED;RECIPE;SOLID;a;GUN_SPEED": [
        "SOLID/RECIPE/SOLID/a",
        "SOLID/RECIPE/SOLID/GUN_SPEED",
    ],
    "unlocked-items;a": ["UNLOCKED/SOLID/UNLOCKED/a"],
    "RESEARCHED;PREREQUISITE;a:b": ["RESEARCH/PREREQUISITE/a/b"],
    "SOLID;INPUT;output; SOLID": [
        "SOLID/INPUT/SOLID/output",
        "SOLID/INPUT/SOLID/ SOLID",
    ],
    "INPUT;SOLID;a:1:2": ["!no_type", "!no_subtype"],
    "SOLID;INPUT;a:1:2;o'clock:1": ["!bad_pair", "SOLID/INPUT/o'clock/1"],
    "": [],
}
TECH_LINE_CASES = {
    "x:r;UNLOCKED;GUN_SPEED;a:1:2": ["UNLOCKED/GUN_SPEED/r/a:1:2"],
    "x:r:s;ROCKETS;a": ["ROCKETS/None/r/a"],
    ":;unlocked-items;prerequisite_researches": [
        "UNLOCKED/SOLID//prerequisite_researches"
    ],
    "x:r;a": ["!no_type"],
    "x:r": [],
    "r;unlocked-items;a:b": ["!bad_header"],
}
# Maps each line to its expected (ig_date, ig_tick, force) or rejection reason.
CLOCK_CASES = {
    "100:75:00.00 :;x;f": ("100:75:0", 21_870_000, "f"),
    "  01:02:03.59: ;;": ("1:2:3", 223_380, ""),
    "0:0:1.234;x;f": ("0:0:1", 60, "f"),
    "0:0:1.2😀😀;x;f": ("0:0:1", 60, "f"),
    "0:0:153722867280912930.0: ;x;f": ("0:0:153722867280912930", 2**63 - 8, "f"),
    "0:0:153722867280912931.0: ;x;f": "bad_clock",
    "0:0:1.2😀;x;f": "bad_clock",
    "0:0:1: ;x;f": "bad_clock",
    "+1:00:00.00: ;x;f": "bad_clock",
    "\t1:00:00.00: ;x;f": "bad_clock",
    "１:00:00.00: ;x;f": "bad_clock",
    "": "bad_clock",
    "0:0:1.0: ;x": "short_line",
}


def outcomes(parsed, texts):
    results_by_text = {text: [] for text in texts}
    columns = ["data_type", "data_subtype", "data_name", "value"]
    for line_pos, *fields in tuples(parsed.facts, "line_pos", *columns):
        results_by_text[texts[line_pos - 1]].append("/".join(fields))
    for line_pos, reason in tuples(parsed.rejections, "line_pos", "reason"):
        results_by_text[texts[line_pos - 1]].append(f"!{reason}")
    return {text: Counter(results) for text, results in results_by_text.items()}


def test_parses_log_tokens(spark):
    parsed = parsing.parse_logs(
        lines(spark, [LOG_LINE_PREFIX + tokens for tokens in LOG_TOKEN_CASES])
    )
    assert outcomes(parsed, list(LOG_TOKEN_CASES)) == {
        k: Counter(v) for k, v in LOG_TOKEN_CASES.items()
    }


def test_parses_tech_tokens(spark):
    parsed = parsing.parse_imports(
        lines(spark, [LOG_LINE_PREFIX]), lines(spark, TECH_LINE_CASES)
    )
    assert outcomes(parsed, list(TECH_LINE_CASES)) == {
        k: Counter(v) for k, v in TECH_LINE_CASES.items()
    }


def test_parses_and_validates_game_clock(spark):
    validated_rows = parsing.validate_log_lines(lines(spark, CLOCK_CASES)).collect()
    assert {
        r.line: r.reason or (r.ig_date, r.ig_tick, r.force) for r in validated_rows
    } == CLOCK_CASES


def test_tech_facts_inherit_context_from_last_valid_log_line_of_same_import(spark):
    log_df = lines(
        spark, ["9:0:0.0: ;x;early", "0:0:2.0: ;x;last", "0:0:3.0: ;x", "junk"]
    )
    tech_lines = ["x:r;unlocked-items;a"]
    tech_df = lines(spark, tech_lines).union(
        lines(spark, tech_lines, date=DATE + timedelta(1))
    )
    parsed = parsing.parse_imports(
        log_df.repartition(3), tech_df.union(lines(spark, tech_lines, "Alpha"))
    )
    assert tuples(parsed.facts, "game_name", "force", "ig_tick") == [
        ("alpha", "last", 120)
    ]
    assert tuples(parsed.rejections, "token", "reason") == [
        (None, "bad_clock"),
        (None, "short_line"),
        ("a", "no_context"),
        ("a", "no_context"),
    ]


def classify_last_token(tokens):
    """Return the type and subtype in effect after the tokens, and whether the last token is data."""
    if not tokens:
        return None, None, False
    (data_type, subtype, _), token = classify_last_token(tokens[:-1]), tokens[-1]
    transitions = {
        marker: (data_type, marker) for marker in TAXONOMY.get(data_type, ())
    }
    transitions |= (
        {marker: (marker, subtype) for marker in TAXONOMY}
        | ALIASES
        | {"": (data_type, subtype)}
    )
    return *transitions.get(token, (data_type, subtype)), token not in transitions


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_random_lines_match_reference_parser(spark, rng):
    token_lists = [
        rng.choices([*MARKERS, "a", "b:1"], k=rng.randint(0, 25)) for _ in range(300)
    ]
    expected = []
    for line_pos, tokens in enumerate(token_lists, start=1):
        for i, token in enumerate(tokens):
            data_type, subtype, is_data = classify_last_token(tokens[: i + 1])
            expected += [(line_pos, i + 3, token, data_type, subtype)] * is_data
    log_df = lines(
        spark, [LOG_LINE_PREFIX + ";".join(tokens) for tokens in token_lists]
    )
    parsed = parsing.parse_logs(log_df)
    columns = ["line_pos", "field_no", "token", "data_type", "data_subtype"]
    assert tuples(parsed.tokens, *columns) == expected
    assert parsed.facts.count() + parsed.rejections.count() == len(expected)


def test_line_with_many_markers_is_fully_parsed(spark):
    log_df = lines(
        spark, [LOG_LINE_PREFIX + "SOLID;INPUT;a:1;OUTPUT;a:2;ROCKETS;3;" * 50_000]
    )
    tech_df = lines(spark, ["x:r;" + "unlocked-items;a;" * 100_000])
    counts_df = (
        parsing.parse_imports(log_df, tech_df)
        .facts.groupBy("data_type", "data_subtype")
        .count()
    )
    assert tuples(counts_df) == [
        ("ROCKETS", "OUTPUT", 50_000),
        ("SOLID", "INPUT", 50_000),
        ("SOLID", "OUTPUT", 50_000),
        ("UNLOCKED", "SOLID", 100_000),
    ]


def test_number_parses_numeric_prefix(spark):
    expected = {
        "12k": 12,
        "1,234.0": 1,
        " \t-1.5e2x": -150,
        "7e": 7,
        "5.": 5,
        "+.5": 0.5,
        "1d": 1,
    }
    expected |= dict.fromkeys(["", "nan", "inf", ".", "-", "４２", "0x1F", " 5"], 0) | {
        None: None
    }
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(tuples(df, "text", number("text"))) == expected


def test_floor_div_is_exact_and_rounds_down(spark):
    values = [-(2**63), -61, -60, -1, 0, 59, 60, 2**63 - 1]
    df = make_df(spark, [(value,) for value in values], "n bigint")
    assert tuples(df, "n", floor_div("n", 60)) == [
        (value, value // 60) for value in values
    ]
