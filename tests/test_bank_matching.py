"""Bank line matching, tested against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from typing import NamedTuple

import pytest

from evenbooks.operators.bank import recon_bank, statement_quarantine
from evenbooks.operators.matching import date_window, typos
from evenbooks.operators.matching.date_window import bank_match_date_window
from evenbooks.operators.matching.subsets import bank_match_subsets
from evenbooks.operators.matching.typos import (
    bank_match_similar_reference,
    find_similar_references,
)
from evenbooks.queries import bank as queries
from tests.helpers import (
    assert_same_rows,
    collect_row_counts,
    make_date,
    make_df,
    to_decimal,
    session_settings,
)

SHARED = "account string, posting_date date, reference string, amount decimal(18,2)"
STATEMENT = f"{SHARED}, line_id long"
LEDGER = f"{SHARED}, document_number string"


class Line(NamedTuple):
    account: str
    date: object
    reference: str | None
    amount: object
    id: object


@pytest.fixture(params=["ordinary groups", "hot groups"])
def both_routes(request):
    if request.param == "hot groups":
        request.getfixturevalue("small_tasks")


def generate_statement_and_ledger(
    days: int, references: list, amounts: list, size: int = 200
) -> tuple[list[Line], list[Line]]:
    rng = random.Random(days)

    def generate_line(identifier) -> Line:
        date = make_date(1) + timedelta(rng.randrange(days))
        return Line(
            rng.choice("AAAB"),
            date,
            rng.choice(references),
            to_decimal(rng.choice(amounts)),
            identifier,
        )

    statement = [generate_line(line_id) for line_id in rng.sample(range(1000), size)]
    return statement, [generate_line(str(rng.randrange(30))) for _ in range(size)]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


@pytest.mark.usefixtures("both_routes")
def test_matches_lines_by_equal_amount_then_sort_order(spark):
    statement, ledger = generate_statement_and_ledger(
        2, ["STANDING"] * 5 + ["X", "Y", None], [5, 5, 5, *range(-9, 9)]
    )
    expected = Counter()
    for key in {line[:3] for line in statement + ledger}:
        bank_lines, gl_lines = (
            sorted(line[3:] for line in side if line[:3] == key)
            for side in (statement, ledger)
        )
        pairs = []
        for bank_line in list(bank_lines) if key[2] else []:
            if amount_matches := [
                gl_line for gl_line in gl_lines if gl_line[0] == bank_line[0]
            ]:
                pairs.append((bank_line, amount_matches[0]))
                bank_lines.remove(bank_line)
                gl_lines.remove(amount_matches[0])
        null_padding = [] if key[2] else [(None, None)] * len(bank_lines)
        pairs += itertools.zip_longest(
            bank_lines, null_padding + gl_lines, fillvalue=(None, None)
        )
        expected.update(
            (*key, bank_line[1], gl_line[1], bank_line[0], gl_line[0])
            for bank_line, gl_line in pairs
        )
    recon_df = recon_bank(
        make_df(spark, STATEMENT, statement), make_df(spark, LEDGER, ledger)
    )
    assert_same_rows(collect_row_counts(recon_df.drop("variance", "status")), expected)


def test_quarantines_invalid_statement_lines_with_reason(spark):
    invalid_lines = [
        (" ", make_date(1), "R", None, 1),
        ("A", None, "R", None, 2),
        ("A", make_date(1), "R", None, 3),
    ]
    statements_df = make_df(
        spark, STATEMENT, [*invalid_lines, ("A", make_date(1), None, to_decimal(0), 4)]
    )
    reasons = dict(
        statement_quarantine(statements_df).select("line_id", "reason").collect()
    )
    assert reasons == {
        1: "missing account",
        2: "missing posting_date",
        3: "missing amount",
    }


def match_greedily(statement: list[Line], ledger: list[Line]) -> Counter:
    candidates = sorted(
        (
            abs((bank_line.date - gl_line.date).days),
            bank_line.id,
            gl_line.date,
            gl_line.id,
            gl_index,
            bank_line,
        )
        for bank_line in statement
        for gl_index, gl_line in enumerate(ledger)
        if (bank_line.account, bank_line.amount) == (gl_line.account, gl_line.amount)
    )
    pairs, matched_gl_indices = {}, set()
    for days_apart, line_id, gl_date, document, gl_index, bank_line in candidates:
        if (
            days_apart <= 3
            and line_id not in pairs
            and gl_index not in matched_gl_indices
        ):
            pairs[line_id] = (
                line_id,
                bank_line.account,
                bank_line.amount,
                bank_line.date,
                gl_date,
                document,
                days_apart,
            )
            matched_gl_indices.add(gl_index)
    return Counter(pairs.values())


@pytest.mark.usefixtures("both_routes")
@pytest.mark.parametrize("days", [3, 25, 90])
def test_date_window_equals_greedy_matching(spark, days):
    statement, ledger = generate_statement_and_ledger(
        days, [None, "X"], [5] * 8 + [-5, 6, 7, 8]
    )
    pairs_df = bank_match_date_window(
        make_df(spark, STATEMENT, statement), make_df(spark, LEDGER, ledger)
    )
    assert_same_rows(collect_row_counts(pairs_df), match_greedily(statement, ledger))


@pytest.mark.usefixtures("both_routes")
def test_date_window_resolves_conflicts_cascading_over_a_year(spark):
    statement = [
        Line("A", make_date(1, 1) + timedelta(offset), None, to_decimal(5), offset)
        for offset in range(0, 365, 2)
    ]
    ledger = [
        Line("A", make_date(1, 1) + timedelta(offset), None, to_decimal(5), "D")
        for offset in range(1, 365, 2)
    ]
    statement.append(Line("B", make_date(1), None, to_decimal(5), 99))
    ledger.append(Line("B", make_date(4), None, to_decimal(5), "D"))
    pairs_df = bank_match_date_window(
        make_df(spark, STATEMENT, statement), make_df(spark, LEDGER, ledger)
    )
    assert_same_rows(collect_row_counts(pairs_df), match_greedily(statement, ledger))


def test_recurring_amount_sweeps_only_conflicting_dates_across_multiple_tasks(
    spark, monkeypatch, tmp_path
):
    original_sweep = date_window._sweep

    def sweep_spy(batches, max_days):
        batches = list(batches)
        if ids := [
            line_id
            for batch in batches
            for line_id in batch["line_id"].drop_null().to_pylist()
        ]:
            (tmp_path / str(min(ids))).write_text(" ".join(map(str, ids)))
        return original_sweep(iter(batches), max_days)

    statement, ledger, conflicting_ids = [], [], set()
    for month, i in itertools.product(range(1, 13), range(6)):
        statement.append(
            Line(
                "A",
                make_date(3 + i % 2 * (month > 4), month),
                None,
                to_decimal(5),
                10 * month + i,
            )
        )
        ledger.append(
            Line("A", make_date([1, 2, 5][i % 3], month), None, to_decimal(5), str(i))
        )
        conflicting_ids |= {statement[-1].id} if month > 4 else set()
    monkeypatch.setattr(date_window, "_sweep", sweep_spy)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs_df = bank_match_date_window(
            make_df(spark, STATEMENT, statement), make_df(spark, LEDGER, ledger)
        )
        assert_same_rows(
            collect_row_counts(pairs_df), match_greedily(statement, ledger)
        )
    ids_per_task = [
        set(map(int, task_file.read_text().split())) for task_file in tmp_path.iterdir()
    ]
    assert len(ids_per_task) > 1 and set().union(*ids_per_task) == conflicting_ids


@pytest.mark.parametrize("edits", [1, 2])
def test_finds_all_similar_references_at_any_length(spark, edits):
    rng, alphabet = random.Random(3), "AB0É😀"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randrange(2) :]
            )
        return text or "A"

    originals = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 8), 16, *range(36, 47), 130]
    }
    variants = {add_typos(text) for text in sorted(originals) for _ in range(25)}
    candidates = [
        (a, b, edit_distance(a, b))
        for a in variants
        for b in originals
        if abs(len(a) - len(b)) <= 2
    ]
    input_dfs = [
        make_df(spark, "reference string", [(text,) for text in side])
        for side in (variants, originals)
    ]
    result_df = find_similar_references(*input_dfs, edits)
    assert_same_rows(
        collect_row_counts(result_df),
        Counter(pair for pair in candidates if pair[2] <= edits),
    )


def test_finds_all_short_similar_pairs_in_isolation(spark):
    texts = [
        "".join(letters)
        for length in range(1, 7)
        for letters in itertools.product("AB", repeat=length)
    ]
    pairs = list(enumerate(itertools.product(texts, texts)))
    input_dfs = [
        make_df(
            spark, "pair long, reference string", [(n, pair[side]) for n, pair in pairs]
        )
        for side in (0, 1)
    ]
    expected = Counter(
        (n, edit_distance(*pair)) for n, pair in pairs if edit_distance(*pair) <= 2
    )
    assert_same_rows(
        collect_row_counts(
            find_similar_references(*input_dfs), "pair", "edit_distance"
        ),
        expected,
    )


def test_long_common_prefix_does_not_cause_quadratic_join(spark):
    def count_joined_rows(size: int) -> int:
        rng = random.Random(size)
        prefix = "STANDING ORDER " * 3
        references_df = make_df(
            spark,
            "reference string",
            [(f"{prefix}{rng.getrandbits(40)}",) for _ in range(size)],
        )
        return typos._join_on_signature(
            *typos._with_branch_positions(references_df, references_df), 2
        ).count()

    assert count_joined_rows(2000) < 2.5 * count_joined_rows(1000) < 100_000


@pytest.mark.usefixtures("both_routes")
def test_suggests_best_fuzzy_match(spark):
    statement, _ = generate_statement_and_ledger(
        2, ["STANDING1"] * 4 + ["STANDIGN", "OTHER", None], range(-30, 30)
    )
    _, ledger = generate_statement_and_ledger(
        3, ["STANDING"] * 4 + ["STANDING2", "SANDING", None], range(-20, 20, 4)
    )

    def get_sort_key(bank_line: Line, gl_line: Line) -> tuple:
        distance = edit_distance(bank_line.reference, gl_line.reference)
        return (
            distance,
            abs(bank_line.amount - gl_line.amount),
            gl_line.reference,
            gl_line.id,
            gl_line.amount,
        )

    expected = Counter()
    for bank_line in statement:
        candidates = [
            line
            for line in ledger
            if line[:2] == bank_line[:2] and bank_line.reference and line.reference
        ]
        distance, _, reference, document, amount = min(
            (get_sort_key(bank_line, line) for line in candidates), default=[9] * 5
        )
        if distance <= 2:
            expected[
                bank_line.id,
                *bank_line[:3],
                reference,
                document,
                distance,
                bank_line.amount - amount,
            ] += 1
    suggestions_df = bank_match_similar_reference(
        make_df(spark, STATEMENT, statement), make_df(spark, LEDGER, ledger)
    )
    assert_same_rows(collect_row_counts(suggestions_df), expected)


def test_matches_ledger_subsets_to_statement_lines(spark):
    unique_ids = map(str, itertools.count())

    def make_ledger_lines(date, amounts, document=None, text=None, reference=None):
        return [
            (
                "A",
                date,
                reference or next(unique_ids),
                to_decimal(amount),
                document or next(unique_ids),
                text,
            )
            for amount in amounts
        ]

    ledger = [
        *make_ledger_lines(make_date(1), range(1, 101), document="PAYROLL"),
        *make_ledger_lines(make_date(1), [700, 80], text="Rent"),
        *make_ledger_lines(make_date(10), [1000, 200, 30, 4], document="BOUNCED"),
        *make_ledger_lines(make_date(20), [-11, -22, 500]),
        *make_ledger_lines(make_date(28), [61, 62], reference="SHARED"),
        *make_ledger_lines(make_date(1, 2), [101, 230, 57, 999]),
        *make_ledger_lines(make_date(1, 3), [40], document="OVERNIGHT"),
        *make_ledger_lines(make_date(2, 3), [2], document="OVERNIGHT"),
        *make_ledger_lines(make_date(1, 4), [10, 20], document="WANTED TWICE"),
        *make_ledger_lines(make_date(5, 4), [14, 16], text="Second choice"),
        *make_ledger_lines(make_date(1, 5), range(1000, 1030)),
    ]
    amounts = {
        1: (make_date(3), 5050),
        2: (make_date(1), 780),
        3: (make_date(10), 1034),
        4: (make_date(20), -33),
    }
    amounts |= {
        5: (make_date(28), 123),
        6: (make_date(11), 1230),
        7: (make_date(2), 5830),
        8: (make_date(4), 5050),
        9: (make_date(5), 780),
    }
    amounts |= {
        10: (make_date(1, 2), 331),
        11: (make_date(2, 3), 42),
        12: (make_date(1, 4), 30),
        13: (make_date(2, 4), 30),
        14: (make_date(1, 5), 7),
    }
    statement = [
        ("A", date, None, to_decimal(amount), line_id)
        for line_id, (date, amount) in amounts.items()
    ]
    result_df = bank_match_subsets(
        make_df(spark, STATEMENT, statement),
        make_df(spark, f"{LEDGER}, je_text string", ledger),
    )
    assert collect_row_counts(result_df, "line_id", "grouped_by", "is_partial") == {
        (1, "DOCUMENT", False): 100,
        (2, "NARRATIVE", False): 2,
        (3, "DOCUMENT", True): 3,
        (4, "DIRECTION", False): 2,
        (10, "NOTHING", False): 2,
        (11, "DOCUMENT", False): 2,
        (12, "DOCUMENT", False): 2,
        (13, "NARRATIVE", False): 2,
        (14, None, None): 1,
    }


def test_subset_of_equal_amounts_requires_two_distinct_references(spark):
    references = {"A": ["R"] * 20, "B": ["R"] * 19 + ["S"]}
    ledger = [
        (account, make_date(1), reference, to_decimal(5), str(i), None)
        for account in references
        for i, reference in enumerate(references[account])
    ]
    statement = [
        ("A", make_date(1), None, to_decimal(50), 1),
        ("B", make_date(1), None, to_decimal(50), 2),
    ]
    result_df = bank_match_subsets(
        make_df(spark, STATEMENT, statement),
        make_df(spark, f"{LEDGER}, je_text string", ledger),
    )
    assert collect_row_counts(result_df, "line_id", "gl_reference") == {
        (2, "R"): 9,
        (2, "S"): 1,
    }


def test_no_unused_ledger_subset_sums_to_unmatched_statement_line(spark):
    rng = random.Random(1)
    days = [make_date(1, 1) + timedelta(rng.randrange(120)) for _ in range(180)]
    ledger = [
        ("A", day, f"R{n}", to_decimal(rng.randrange(1, 40)), str(n % 50), None)
        for n, day in enumerate(days[:120])
    ]
    statement = [
        Line("A", day, None, to_decimal(rng.randrange(90)), n)
        for n, day in enumerate(days[120:])
    ]
    input_dfs = make_df(spark, STATEMENT, statement), make_df(
        spark, f"{LEDGER}, je_text string", ledger
    )
    rows = bank_match_subsets(*input_dfs).collect()
    match_counts = Counter(row.gl_reference for row in rows)
    assert len(match_counts) > 40 and set(match_counts.values()) == {1}
    for line in statement:
        if group := [row for row in rows if row.line_id == line.id]:
            assert len(group) > 1 and sum(row.gl_amount for row in group) == line.amount
            assert all(abs((row.gl_date - line.date).days) <= 3 for row in group)
        else:
            unmatched_amounts = [
                gl_line[3]
                for gl_line in ledger
                if gl_line[2] not in match_counts
                and abs((gl_line[1] - line.date).days) <= 3
            ]
            subsets = (
                subset
                for size in range(2, len(unmatched_amounts) + 1)
                for subset in itertools.combinations(unmatched_amounts, size)
            )
            assert line.amount not in map(sum, subsets)


def test_matched_subsets_sum_to_statement_amount_without_reusing_ledger_lines(
    spark, odd_books
):
    groups = defaultdict(list)
    for row in (
        queries.bank_match_subsets(spark, odd_books)
        .filter("status = 'EXPLAINED'")
        .collect()
    ):
        groups[row.line_id].append(row)
    assert groups
    for rows in groups.values():
        assert sum(row.gl_amount for row in rows) == rows[0].statement_amount
        assert len(rows) == rows[0].gl_lines > 1
        assert all(abs((row.gl_date - row.statement_date).days) <= 3 for row in rows)
    match_counts = Counter(
        (row.account, *row[-4:]) for rows in groups.values() for row in rows
    )
    unmatched_gl_df = queries.recon_bank(spark, odd_books).filter("status = 'GL ONLY'")
    assert not match_counts - collect_row_counts(
        unmatched_gl_df,
        "account",
        "posting_date",
        "document_number",
        "reference",
        "gl_amount",
    )
