"""Generate small random input tables that cover edge cases.

All names and log lines here, including the malformed ones, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

GAMES = [
    "hot",
    "007",
    "7",
    "",
    "Hot",
    "hot ",
    "a/b=c%3A:'d",
    "..",
    "é",
    "é",
    "工場",
    "😀",
]
FORCES = ["player", "Player", "", "队"]
DATA_NAMES = ["cog", "cog ", "", "o'clock", "SOLID", "～", "😀"]
RESEARCHES = ["", "a", "B", "c", "d", "e", "f", "g", "RESEARCH", "UNLOCKED", "～", "😀"]
EDGE_CASE_VALUES = [
    "",
    "nan",
    "inf",
    "12k",
    " 7",
    "7 ",
    "\v3",
    "+.5",
    "-4",
    "1e3",
    "7e",
    "1,234.0",
    "４２",
    "5.",
]
# The second date falls into a daylight saving gap of the test session's time zone.
DATES = [datetime(2024, 1, 31, 23, 59, 59), datetime(2024, 3, 10, 2, 30)] + [
    datetime(2024, 4, day) for day in (1, 2, 3)
]
TICKS = [0, 60, 120, 215_940, 216_000] + [
    day * 5_184_000 + offset for day in (1, 2, 3, 9) for offset in (-60, 0, 60, 600_000)
]
TYPES = ["SOLID", "FLUID", "KILLS", "BUILD", "LAUNCHED", "ROCKETS", "EVOLUTION"]
UNLOCK_SUBTYPES = [
    "RECIPE",
    "GIVEN_ITEM",
    "ITEM_GIVEN",
    "TURRET_ATTACK",
    "GUN_SPEED",
    "OTHERS",
    "None",
]
MARKERS = [
    *TYPES,
    *UNLOCK_SUBTYPES,
    *[
        "INPUT",
        "OUTPUT",
        "input",
        "RESEARCH",
        "COMPLETED",
        "PREREQUISITE",
        "UNLOCKED",
        "",
    ],
    *["RESEARCHED", "unlocked-items", "unlocked-fluids", "prerequisites-researches"],
]
EDGE_CASE_LOG_LINES = [
    "",
    ";",
    "00:00:01.00: ",
    "00:00:01.00: ;stats",
    "00:00:01.00: ;stats;",
    "00:00:01.00: ;stats;player;",
    "00:00:01: ;stats;player;SOLID;INPUT;cog:1",
    "+1:00:00.00: ;stats;player;SOLID;INPUT;cog:1",
    "１:00:00.00: ;stats;player;SOLID;INPUT;cog:1",
    "  100:75:000000000000000000000061.5😀 ;stats;player;ROCKETS;1",
    "0:0:1.123;;;SOLID;INPUT;a\u0085b\v\f\0:1",
    "0:0:1.1😀;stats;player;ROCKETS;1",
    "﻿00:00:01.00: ;stats;player;ROCKETS;1",
    "42700796466920:0:0.0: ;stats;player;EVOLUTION;1",
    "42700796466920:59:0.0: ;stats;player;EVOLUTION;1",
    "99999999999999999999:0:0.0: ;stats;player;EVOLUTION;1",
]


def generate_tables(seed):
    """Return rows for every input table, skewed so that one game has about a third of them."""
    rng = random.Random(seed)
    uploads = _random_uploads(rng)
    paths = [path for path, _ in uploads] + [None, "missing", "A.log"]
    games = [*GAMES[:4], None]
    requests = [
        (
            request_id,
            rng.choice(DATES[:2]),
            rng.choice(games),
            rng.choice(paths),
            rng.choice(paths),
        )
        for request_id in range(40)
    ]
    return {
        "raw_data": _facts(rng),
        "log_lines": _random_pending_lines(rng, _random_log_line),
        "tech_lines": _random_pending_lines(rng, _random_tech_line),
        "live_lines": _random_messages(rng),
        "import_requests": requests,
        "upload_files": uploads,
    }


def _random_game(rng):
    return "hot" if rng.random() < 0.3 else rng.choice(GAMES)


def _number(rng):
    return (
        rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.2
        else str(rng.choice([0, 1, 5, 5, 0.25, 0.95, 90]))
    )


def _facts(rng):
    rows = []
    for game in GAMES:
        snapshot = []
        for date in sorted(rng.sample(DATES, rng.randint(1, 4))):
            snapshot = [row for row in snapshot if rng.random() < 0.8]
            snapshot += _random_import_facts(rng, scale=5 if game == "hot" else 1)
            n_copies = rng.choice([1, 1, 1, 2])
            for force, tick, kind, name, value in snapshot * n_copies:
                game_time = f"0:{rng.choice([0] * 30 + [1])}:{tick // 60}"
                rows.append(
                    (date, game, force, game_time, tick, *kind.split("/"), name, value)
                )
    rng.shuffle(rows)
    return rows


def _random_import_facts(rng, scale):
    rows = []

    def add_fact(force, tick, kind, name, value):
        rows.append((force, tick, kind, name, None if rng.random() < 0.05 else value))

    for _ in range(4 * scale):
        force, name, data_type = map(
            rng.choice, (FORCES, DATA_NAMES, [*TYPES, "SOLID"])
        )
        for tick in rng.sample(TICKS, rng.choice([1, 3, 18])):
            for subtype in rng.choice(
                [["INPUT"], ["OUTPUT"]] + [["INPUT", "OUTPUT"]] * 5
            ):
                add_fact(force, tick, f"{data_type}/{subtype}", name, _number(rng))
    for _ in range(rng.choice([0, 3, 6]) + scale - 1):
        force, tick = rng.choice(FORCES), rng.choice(TICKS)
        edge = sorted(rng.choices(RESEARCHES, k=2), reverse=rng.random() < 0.1)
        add_fact(force, tick, "RESEARCH/PREREQUISITE", *edge)
        add_fact(
            force,
            tick,
            f"UNLOCKED/{rng.choice(TYPES[:2])}",
            rng.choice(edge),
            rng.choice(DATA_NAMES),
        )
        add_fact(
            force,
            tick,
            f"UNLOCKED/{rng.choice(UNLOCK_SUBTYPES)}",
            rng.choice(DATA_NAMES[:2]),
            _number(rng),
        )
        for research in rng.sample(RESEARCHES, 2):
            add_fact(force, tick, "RESEARCH/COMPLETED", "RESEARCH", research)
    return rows


def _random_log_line(rng):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_LOG_LINES)
    tokens = []
    for _ in range(rng.randint(1, 4)):
        name = rng.choice(DATA_NAMES[:3])
        produced, consumed = (f"{name}:{_number(rng)}" for _ in range(2))
        tokens += rng.choice(
            [
                [rng.choice(TYPES[:4]), "INPUT", produced, "OUTPUT", consumed],
                ["SOLID", rng.choice(["INPUT", "OUTPUT"]), produced],
                [rng.choice(TYPES[4:]), rng.choice([produced, _number(rng)])],
                ["RESEARCHED", rng.choice(RESEARCHES)],
                rng.choices(MARKERS + [produced, "a:1:2", ":", "::"], k=3),
            ]
        )
    game_time = f"{rng.choice([0, 0, 23, 24, 50]):02}:00:0{rng.randint(0, 1)}.{rng.randint(0, 59)}: "
    return ";".join([game_time, "stats", rng.choice(FORCES), *tokens])


def _random_tech_line(rng):
    template = rng.choice(["research-name:{}"] * 6 + ["{}", ":{}:rest"])
    tokens = MARKERS[-3:] * 6 + MARKERS + RESEARCHES * 3 + ["a:1:2"]
    return ";".join(
        [
            template.format(rng.choice(RESEARCHES)),
            *rng.choices(tokens, k=rng.randint(0, 7)),
        ]
    )


def _random_pending_lines(rng, make_line):
    rows = []
    for game, date in sorted(
        {(_random_game(rng), rng.choice(DATES[1:4])) for _ in range(30)}
    ):
        position = rng.choice([-(2**45), 0])
        for _ in range(60 if game == "hot" else rng.choice([1, 2, 25])):
            position += rng.choice([1, 1, 1, 2**19, 2**21, 2**41])
            rows.append((game, date, position, make_line(rng)))
    rng.shuffle(rows)
    return rows


def _random_messages(rng):
    rows = []
    for message_id in range(400):
        offset = timedelta(
            minutes=10 * rng.randint(-90, 90), microseconds=rng.randint(0, 1)
        )
        sent_at = DATES[1] + offset
        received_at = sent_at + timedelta(seconds=rng.choice([0, 5, 600, 601, 172_800]))
        line = None if rng.random() < 0.1 else _random_log_line(rng)
        row = (
            message_id,
            _random_game(rng),
            None if rng.random() < 0.1 else sent_at,
            received_at,
            line,
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _random_uploads(rng):
    paths = [
        "a.log",
        "a.log/b",
        "../up",
        "/abs",
        "",
        "_x",
        "x.gz",
        "*[1]{2}?",
        "工 場+%41",
        "a.LOG",
    ]
    rows = [
        ("empty", ""),
        ("blank", "\n"),
        ("blanks", "\r\r\n\n\r"),
        ("mark", "﻿x:a;ROCKETS;b"),
    ]
    for path in paths:
        lines = [
            rng.choice([_random_log_line, _random_tech_line])(rng)
            for _ in range(rng.choice([1, 20]))
        ]
        content = "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
        rows.append((path, content + rng.choice(["", _random_log_line(rng)])))
    return rows
