"""Probabilistic linkage on made-up people whose true duplicates are known."""

import random
from datetime import date, timedelta
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, struct

from carestrata.identity.candidates import (
    find_similar_identities,
    close_dates,
    close_names,
)
from carestrata.identity.linkage import fit_model, link_records
from carestrata.identity.matching import IDENTITY_FIELDS
from carestrata.identity.queries import probabilistic_patient_linkage
from carestrata.schemas import RAW_PATIENTS
from carestrata.session import session_settings
from tests.support import to_multiset, make_df, count_shuffled_rows, to_tuples


def test_miswritten_duplicates_are_found_and_namesakes_are_not(spark):
    rng = random.Random(0)

    def name():
        return "".join(
            rng.choice("bdgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        )

    def misspelt(text):
        place = rng.randrange(len(text))
        return (
            text[:place] + rng.choice(["", "x", "x" + text[place]]) + text[place + 1 :]
        )

    def wrong_year(dob):
        return dob[:3] + str(9 - int(dob[3])) + dob[4:]

    errors = [
        lambda first, last, dob: (first.upper(), f" {last}", dob),
        lambda first, last, dob: (misspelt(first), misspelt(last), dob),
        lambda first, last, dob: (first, misspelt(last), wrong_year(dob)),
        lambda first, last, dob: (misspelt(first), last, wrong_year(dob)),
        lambda first, last, dob: (first, last, f"{dob[5:7]}/{dob[8:]}/{dob[:4]}"),
        lambda first, last, dob: (None, last, dob),
        lambda first, last, dob: (first, name(), dob),
    ]
    first_names = [name() for _ in range(150)]
    last_names = [name() for _ in range(400)]
    records, duplicates = [], set()
    for n in range(3000):
        first, last, gender = (
            rng.choice(first_names),
            rng.choice(last_names),
            rng.choice("FM"),
        )
        dob = str(date(1930, 1, 1) + timedelta(rng.randrange(30_000)))
        records.append((f"A{n}", first, last, gender, dob))
        if n < 300:
            first, last, dob = errors[n % len(errors)](first, last, dob)
            records.append((f"B{n}", first, last, gender, dob))
            duplicates.add((f"A{n}", f"B{n}"))

    links = to_tuples(link_records(make_df(spark, records, RAW_PATIENTS)))
    accepted = {
        (one, other) for one, other, probability, *_ in links if probability > 0.5
    }
    assert len(accepted & duplicates) >= 0.97 * len(duplicates)
    assert len(accepted & duplicates) >= 0.95 * len(accepted)


def probabilities(spark, records, **options):
    return {
        link[:2]: link[2]
        for link in to_tuples(
            link_records(make_df(spark, records, RAW_PATIENTS), **options)
        )
    }


def test_slips_in_several_fields_are_found_among_common_names_and_survive_namesakes(
    spark,
):
    rng = random.Random(1)

    def names(count):
        spelt = [
            "".join(rng.choice("bdgklmnprstv") + rng.choice("aeiou") for _ in range(4))
            for _ in range(count)
        ]
        return rng.choices(spelt, [1 / (rank + 3) for rank in range(count)], k=3000)

    def slip(name):
        place = rng.randrange(len(name) - 1)
        return (
            name[:place]
            + rng.choice([name[place + 1] + name[place], "x" + name[place + 1]])
            + name[place + 2 :]
        )

    records, duplicates = [], set()
    for n, (first, last) in enumerate(zip(names(120), names(400))):
        year, (month, day), gender = (
            rng.randrange(1930, 2010),
            rng.sample(range(1, 13), 2),
            rng.choice("FM"),
        )
        day = day if n < 400 else rng.randrange(1, 29)
        records.append((f"A{n}", first, last, gender, f"{year}-{month}-{day}"))
        if n < 400:
            slipped = (
                slip(first),
                slip(last),
                rng.choice([f"{year}-{day}-{month}", f"{year ^ 1}-{month}-{day}"]),
            )
            first, last, dob = (
                rng.choice(pair) for pair in zip((first, last, records[-1][4]), slipped)
            )
            records.append((f"B{n}", first, last, gender, dob))
            duplicates.add((f"A{n}", f"B{n}"))
    twins = [
        ("maria keller 1975-03-12", "maria keller 1975-12-03"),
        ("oliver schmidt 1966-04-17", "oliver schmdit 1966-04-18"),
        ("katarina lindqvist 1959-09-21", "katerina lindquist 1959-09-22"),
    ]
    for n, pair in enumerate(twins):
        records += [
            (f"{side}{n}", *each.split()[:2], "X", each.split()[2])
            for side, each in zip("CD", pair)
        ]

    likely = {
        pair
        for pair, probability in probabilities(spark, records).items()
        if probability > 0.5
    }
    assert {(f"C{n}", f"D{n}") for n in range(3)} <= likely
    assert len(likely & duplicates) >= 0.97 * len(duplicates) and len(
        likely & duplicates
    ) >= 0.95 * len(likely)

    with_namesake = probabilities(
        spark, [*records, ("E", "maria", "keller", "X", "1940-07-30")]
    )
    assert (
        all(with_namesake[pair] > 0.5 for pair in likely)
        and with_namesake["C0", "E"] < 0.5
    )


def test_a_crowd_of_namesakes_is_ruled_out_by_its_score_but_its_close_pairs_are_listed(
    spark,
):
    crowd = [
        (f"P{n:02}", "john", "smith", "M", str(date(1930, 1, 1) + timedelta(401 * n)))
        for n in range(61)
    ]
    crowd.append(("Q", "john", "smith", "M", "1930-01-07"))
    every_pair = probabilities(spark, crowd, min_probability=0)
    assert len(every_pair) == 62 * 61 / 2 and sorted(every_pair.values())[-2] < 0.1
    assert probabilities(spark, crowd) == {("P00", "Q"): every_pair["P00", "Q"]}


def make_identities_df(spark, rows):
    schema = ", ".join(f"{field} string" for field in IDENTITY_FIELDS)
    return make_df(spark, sorted(set(rows)), schema).withColumn(
        "record", struct(*IDENTITY_FIELDS)
    )


def test_a_common_name_is_not_shuffled_once_for_each_of_its_misspellings(spark):
    rng = random.Random(2)
    common, families = (
        ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(n)]
        for n in (20, 1000)
    )
    misspelt = {
        name[:-1] + letter for name in common for letter in ascii_lowercase
    } - set(common)
    people = [(first, last, "19800101") for first in common for last in families]
    rows = make_identities_df(
        spark, people + [(first, families[0], "19800101") for first in misspelt]
    )
    pairs = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(
            spark, lambda: pairs.extend(find_similar_identities(rows).collect())
        ) < 25 * len(people)
    assert len(pairs) == len(common) * 26 * 25 / 2


def test_alike_identities_equal_comparing_all_pairs(spark):
    rng = random.Random(3)

    def name():
        return "".join(rng.choices("aaabc", k=rng.randint(2, 5)))

    dates = [
        "19800102",
        "19800201",
        "19080102",
        "19810102",
        "19800120",
        "19801002",
        "19800103",
        "19751111",
    ]
    rows = make_identities_df(
        spark, [(name(), name(), rng.choice(dates)) for _ in range(300)]
    )

    def alike(field, are_close):
        one, other = col("a")[field], col("b")[field]
        return (one == other) | are_close(one, other)

    every = (
        rows.select(col("record").alias("a"))
        .crossJoin(rows.select(col("record").alias("b")))
        .filter("a < b")
    )
    in_names = alike("first_name", close_names) & alike("last_name", close_names)
    wanted = every.filter(in_names & alike("birth_date", close_dates)).collect()
    assert len(wanted) > 300 and to_multiset(
        find_similar_identities(rows).collect()
    ) == to_multiset(wanted)


def test_agreement_that_is_rare_by_chance_counts_for_more():
    same = ("exact",) * 4
    vague = ("exact", "close", "close", "different")
    random_pairs = {
        ("different",) * 4: 5000,
        ("exact", "close", "close", "exact"): 2000,
        ("different", "exact", None, None): 9,
    }
    model = fit_model({same: 200, vague: 200}, random_pairs)
    assert model.probability(same) > 0.9 > 0.1 > model.probability(vague)


def test_many_ids_with_one_identity_give_one_link_each(spark):
    records = [
        (f"P{n:03}", "unknown", "unknown", "U", "1900-01-01") for n in range(200)
    ]
    links = to_tuples(link_records(make_df(spark, records, RAW_PATIENTS)))
    assert sorted(link[:2] for link in links) == [
        ("P000", f"P{n:03}") for n in range(1, 200)
    ]


@pytest.mark.usefixtures("at_scale")
def test_each_pair_has_one_probability_on_awkward_tables(spark, awkward_dir):
    links = to_tuples(probabilistic_patient_linkage(spark, awkward_dir))
    assert len({link[:2] for link in links}) == len(links) > 0
    assert all(
        one < other and 0 <= probability <= 1 for one, other, probability, *_ in links
    )


def test_no_patients_give_no_links(spark, empty_dir):
    assert probabilistic_patient_linkage(spark, empty_dir).isEmpty()
