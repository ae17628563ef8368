"""Naive reference implementations for queries that SQL can't express. Each is registered under its query's name."""

import math
import re
import unicodedata
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pyarrow.parquet as pq

from certifeed.registry.schema import (
    BASE_COLUMNS,
    DATA_TABLES,
    DETAIL_COLUMNS,
    PARTNER_COLUMNS,
    STORE_TABLES,
    TEXT_COLUMNS,
)
from certifeed.sources.csv_files import HEADERS
from tests.support.plain_reading import (
    Node,
    catalog_entries,
    cells,
    parse_csv_rows,
    day_first,
    parse_first_document,
    group_by,
    normalize_name,
    parse_date,
    trim_to_none,
    extract_zip_members,
    normalize_siret,
)

RNCP = "export-fiches-rncp-v4-1"
RS = "export-fiches-rs-v4-1"
EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def loadable_records(rows) -> list[Node]:
    return [row.node for row in rows if row.node.number]


def latest_by_number(rows) -> dict[str, Node]:
    return {node.number: node for node in loadable_records(rows)}


def count_children(nodes) -> tuple[int, int, int]:
    certifiers = {
        (node.number, entry[0]) for node in nodes for entry in node.certifiers
    }
    return (
        len(certifiers),
        sum(len(node.partners) for node in nodes),
        sum(len(node.blocks) for node in nodes),
    )


def count_parsed_rows(nodes) -> tuple[int, ...]:
    return (
        len(nodes),
        sum(count_children([node])[0] for node in nodes),
        *count_children(nodes)[1:],
    )


def counts_after_sync(data, nodes) -> tuple[int, ...]:
    if not nodes:
        return tuple(len(getattr(data, table)) for table in DATA_TABLES)
    return len(
        {row.numero_fiche for row in data.fiches} | {node.number for node in nodes}
    ), *count_children(nodes)


def overview_after_sync(data, nodes, columns=("intitule", "actif")) -> list[tuple]:
    overview = {row.numero_fiche: cells(row, columns) for row in data.fiches}
    overview |= {node.number: tuple(map(node.column, columns)) for node in nodes}
    nodes_by_number = group_by(nodes, lambda node: node.number)
    return [
        (
            key,
            *values,
            *(
                count_children(nodes_by_number[key])
                if nodes
                else data.child_counts(key)
            ),
        )
        for key, values in overview.items()
    ]


def records_if_all_valid(documents) -> list[Node]:
    return (
        [node for root in documents for node in root.every(".//FICHE") if node.number]
        if all(documents)
        else []
    )


@expected
def sync_from_catalog(data):
    latest = [
        max(reversed(data.offered(family)), key=lambda entry: entry.title, default=None)
        for family in (RNCP, RS)
    ]
    feeds = [data.downloads(entry) for entry in latest]
    documents = (
        [parse_first_document(file.content) for feed in feeds for file in feed]
        if all(feeds)
        else []
    )
    return overview_after_sync(data, records_if_all_valid(documents))


@expected
def sync_from_xml_files(data):
    for folder, files in group_by(
        data.files(".xml"), lambda file: file.path.rpartition("/")[0]
    ).items():
        nodes = records_if_all_valid([Node.parse(file.content) for file in files])
        yield folder, len(files), bool(nodes), *counts_after_sync(data, nodes)


@expected
def sync_fiches(data):
    incoming = latest_by_number(data.newest)
    existing = {row.numero_fiche for row in data.fiches}
    yield from (
        (*cells(row, TEXT_COLUMNS), "keep")
        for row in data.fiches
        if row.numero_fiche not in incoming
    )
    for number, node in incoming.items():
        yield *map(node.column, TEXT_COLUMNS), (
            "update" if number in existing else "insert"
        )


@expected
def sync_fiches_by_snapshot(data):
    stored = {row.numero_fiche for row in data.fiches}
    for day, rows in data.snapshots.items():
        incoming = latest_by_number(rows).keys()
        yield day, len(incoming - stored), len(incoming & stored), len(
            stored - incoming
        )
        stored |= incoming


@expected
def sync_certificateurs(data):
    deduplicated = [
        (node.number, *entries[0])
        for node in loadable_records(data.newest)
        for entries in group_by(node.certifiers, lambda entry: entry[0]).values()
    ]
    for (number, siret), entries in group_by(
        deduplicated, lambda entry: entry[:2]
    ).items():
        yield number, siret or "", entries[0][2], next(
            (entry[3] for entry in reversed(entries) if entry[3]), None
        )


def incoming_partners(data) -> list[tuple]:
    return [
        (node.number, *entry)
        for node in loadable_records(data.newest)
        for entry in node.partners
    ]


def number_rows(rows, *prefix) -> list[tuple]:
    return [(*prefix, row_number, *row) for row_number, row in enumerate(rows, start=1)]


@expected
def sync_partenaires(data):
    return number_rows(incoming_partners(data))


@expected
def sync_blocs(data):
    return number_rows(
        (node.number, *entry)
        for node in loadable_records(data.newest)
        for entry in node.blocks
    )


@expected
def export_volumes(data):
    return [count_parsed_rows(loadable_records(data.newest))]


@expected
def sync_status_append(data):
    yield from (
        cells(row, ["id", "fiches", "certificateurs", "partenaires", "blocs"])
        for row in data.sync_status
    )
    yield max((row.id for row in data.sync_status), default=0) + 1, *count_parsed_rows(
        loadable_records(data.newest)
    )


@expected
def sync_first_load(data):
    nodes = loadable_records(next(iter(data.snapshots.values()), []))
    return zip(
        DATA_TABLES,
        count_parsed_rows(nodes),
        (len({node.number for node in nodes}), *count_children(nodes)),
    )


@expected
def sync_restart_after_stop(data):
    for run_count, phase in enumerate(["stopped", "restarted", "repeated"]):
        nodes = loadable_records(data.newest) if run_count else []
        row_counts = *counts_after_sync(data, nodes), len(data.sync_status) + (
            run_count if nodes else 0
        )
        yield from (
            (phase, table, row_count)
            for table, row_count in zip(STORE_TABLES, row_counts)
        )


@expected
def sync_to_database(data):
    return overview_after_sync(
        data,
        loadable_records(data.newest),
        ("intitule", "actif", "capacites_attestees"),
    )


@expected
def truncate_store_tables(data):
    for index, table in enumerate(STORE_TABLES):
        row_count = len(getattr(data, table))
        yield table, row_count, 0 if index < 3 else row_count, ",".join(
            pq.read_table(f"{data.path}/{table}.parquet").column_names
        )


def csv_target(path: str) -> str:
    rules = zip(
        ["Certificateurs", "Standard", "Partenaires", "Blocs"],
        ["certificateurs", "fiches", *DATA_TABLES[2:]],
    )
    return next((table for keyword, table in rules if keyword in path), "ignored")


def parse_csv_for_table(file, table: str) -> list[tuple]:
    header, *rows = parse_csv_rows(file.content) or [[]]
    column_indices = [
        header.index(name) if name in header else None for name in HEADERS[table]
    ]
    return [
        tuple(dict(enumerate(row)).get(index) or None for index in column_indices)
        for row in rows
    ]


@expected
def csv_file_routing(data):
    for file in data.files(".csv"):
        target = csv_target(file.path)
        header = set(next(iter(parse_csv_rows(file.content)), []))
        if target == "ignored":
            yield file.file_id, target, None, None
        else:
            yield file.file_id, target, ",".join(
                sorted({*HEADERS[target]} - header)
            ), ",".join(sorted(header - {*HEADERS[target]}))


@expected
def csv_read_standard_files(data):
    for file in data.files(".csv"):
        if csv_target(file.path) == "fiches":
            yield from number_rows(parse_csv_for_table(file, "fiches"), file.file_id)


@expected
def csv_sync_from_files(data):
    files = group_by(data.files(".csv"), lambda file: csv_target(file.path))
    csv_rows = {
        table: [
            row for file in files[table] for row in parse_csv_for_table(file, table)
        ]
        for table in DATA_TABLES
    }

    def summarize_merge(table, source_keys, target_keys, full_sync):
        incoming = set(source_keys)
        existing = set(target_keys)
        updated = sum(key in incoming for key in target_keys)
        inserted = sum(
            key not in existing for key in (incoming if full_sync else source_keys)
        )
        retained = updated if full_sync and files[table] else len(target_keys)
        rows_read = len(csv_rows[table])
        deleted = len(getattr(data, table)) - retained
        return (
            table,
            rows_read,
            rows_read - len(source_keys),
            inserted,
            updated,
            deleted,
            retained + inserted,
        )

    valid_fiches = [row for row in csv_rows["fiches"] if row[0]]
    number_by_id = {row[0]: row[1] for row in valid_fiches}
    removed = {
        row.numero_fiche
        for row in data.fiches
        if files["fiches"] and row.id_fiche not in number_by_id
    }
    parent_keys = (
        set(number_by_id.values())
        if files["fiches"]
        else {row.numero_fiche for row in data.fiches}
    ) - {None}
    yield summarize_merge(
        "fiches",
        [row[0] for row in valid_fiches],
        [row.id_fiche for row in data.fiches],
        True,
    )
    for table, get_merge_key, key_columns in [
        (
            "certificateurs",
            lambda row: (row[0], row[1] or ""),
            ["numero_fiche", "siret_certificateur"],
        ),
        (
            "partenaires",
            lambda row: (*row[:2], (row[2] or "UNKNOWN").strip()),
            PARTNER_COLUMNS[:3],
        ),
        (
            "bloc_competences",
            lambda row: row[:2],
            ["numero_fiche", "bloc_competences_code"],
        ),
    ]:
        source_keys = [
            get_merge_key(row) for row in csv_rows[table] if row[0] in parent_keys
        ]
        target_keys = [
            cells(row, key_columns)
            for row in getattr(data, table)
            if row.numero_fiche not in removed
        ]
        yield summarize_merge(
            table, source_keys, target_keys, table == "certificateurs"
        )


def enriched(data, nodes, *extra_columns):
    latest = {node.raw("NUMERO_FICHE"): node for node in nodes}
    for row in data.fiches:
        node = latest.get(row.numero_fiche)
        details = (
            [node.raw(name.upper()) for name in DETAIL_COLUMNS]
            if node
            else cells(row, DETAIL_COLUMNS)
        )
        yield row.numero_fiche, *cells(row, extra_columns), *details, bool(node)


@expected
def enrich_fiche_details(data):
    return enriched(
        data, [row.node for row in data.newest if row.registry == "RNCP"], "intitule"
    )


@expected
def enrich_match_report(data):
    existing = {row.numero_fiche for row in data.fiches}
    records = [row for row in data.newest if row.registry == "RNCP"]
    for file_name, rows in group_by(records, lambda row: row.file_name).items():
        numbers = [row.node.raw("NUMERO_FICHE") for row in rows]
        matched = sum(number in existing for number in numbers)
        skipped = numbers.count(None)
        yield file_name, len(rows), matched, len(rows) - matched - skipped, skipped


@expected
def daily_detail_update(data):
    entries = (
        data.offered(RNCP, str(data.last_response.fetched_at.date()))
        if data.last_response
        else []
    )
    archives = [
        extract_zip_members(file.content)
        for file in data.downloads(entries[0] if entries else None)
    ]
    documents = [
        Node.parse(member) for members in archives for _, member in members or []
    ]
    all_valid = None not in archives and all(documents)
    return enriched(
        data, [node for root in documents for node in root.every("FICHE") if all_valid]
    )


@expected
def archive_xml_members(data):
    for file in data.files(".zip"):
        members, stem = (
            extract_zip_members(file.content),
            file.path.rpartition("/")[2][:-4],
        )
        if not members:
            yield file.file_id, 0, (
                "unreadable" if members is None else "no_xml"
            ), None, None
        yield from number_rows(
            [("ok", f"{stem}_{name}", len(member)) for name, member in members or []],
            file.file_id,
        )


def feed_version(root: Node) -> str | None:
    return root.raw("VERSION_FLUX") if root.at("VERSION_FLUX") else "Unknown"


@expected
def xml_file_validation(data):
    documents = [
        (file.file_id, 0, file.path, file.content) for file in data.files(".xml")
    ]
    for file in data.files(".zip"):
        documents += number_rows(extract_zip_members(file.content) or [], file.file_id)
    for file_id, member_no, _, content in documents:
        if root := Node.parse(content):
            numbers = [node.number for node in root.every(".//FICHE")]
            yield file_id, member_no, "ok" if numbers else "no_records", feed_version(
                root
            ), len(numbers), numbers.count(None)
        else:
            yield file_id, member_no, "ill_formed", None, None, None


@expected
def latest_export_preview(data):
    for file in data.downloads(
        max(data.offered(RNCP), key=lambda entry: entry.created_at, default=None)
    ):
        root = parse_first_document(file.content)
        for position, node in enumerate(root.every("FICHE")[:3], start=1):
            full_values = map(
                node.raw, ["NUMERO_FICHE", "INTITULE", "SECTEURS_ACTIVITE"]
            )
            truncated_values = [
                f"{node.raw(name)!s:.100}..."
                for name in [
                    "ACTIVITES_VISEES",
                    "CAPACITES_ATTESTEES",
                    "TYPE_EMPLOI_ACCESSIBLES",
                ]
            ]
            yield file.file_id, position, len(root.every("FICHE")), feed_version(
                root
            ), *full_values, *truncated_values


def raw_codes(node: Node) -> dict[str, list[tuple]]:
    return {
        scheme: [
            (entry.raw("CODE"), entry.raw(label))
            for entry in node.every(f"CODES_{scheme}/{scheme}")
        ]
        for scheme, label in [("ROME", "LIBELLE"), ("NSF", "INTITULE")]
    }


@expected
def lookup_feed_record(data):
    for row in [
        row for row in data.newest if row.node.raw("NUMERO_FICHE") == "RNCP37395"
    ][:1]:
        code_lists = [
            " | ".join(f"{code}: {label}" for code, label in codes) or None
            for codes in raw_codes(row.node).values()
        ]
        yield row.record_id, *[
            row.node.raw(name.upper()) for name in ["intitule", *DETAIL_COLUMNS]
        ], *code_lists


@expected
def feed_classification_codes(data):
    for row in data.newest:
        for scheme, codes in raw_codes(row.node).items():
            yield from number_rows(
                [(row.node.raw("NUMERO_FICHE"), *code) for code in codes],
                row.record_id,
                scheme,
            )


@expected
def fiche_access_routes(data):
    for number, node in latest_by_number(data.newest).items():
        routes = [
            node.at(f"SI_JURY_{route}")
            for route in ["FI", "CA", "FC", "CQ", "CL", "VAE"]
        ]
        flags = [route.value("ACTIF") == "Oui" for route in routes]
        juries = filter(None, (route.value("COMPOSITION") for route in routes))
        yield number, *(flags if True in flags else [None] * 6), next(juries, None)


def entries_per_fiche(data, get_entries):
    return [
        row
        for number, node in latest_by_number(data.newest).items()
        for row in number_rows(get_entries(node), number)
    ]


@expected
def fiche_statistics(data):
    def parse_int(text):
        return (
            int(text)
            if re.fullmatch("[0-9]+", text or "") and int(text) < 2**63
            else None
        )

    def get_yearly_statistics(node):
        tags = (
            "NOMBRE_CERTIFIES",
            "NOMBRE_CERTIFIES_VAE",
            "TAUX_INSERTION_GLOBAL_6MOIS",
            "TAUX_INSERTION_METIER_2ANS",
        )
        by_year = group_by(
            node.entries(
                "STATISTIQUES_PROMOTIONS", "STATISTIQUES_PROMOTION", "ANNEE", *tags
            ),
            lambda row: row[0],
        )
        return [
            (year, *map(parse_int, row[1:]))
            for year in sorted(filter(None, by_year))[::-1]
            for row in by_year[year]
        ]

    return entries_per_fiche(data, get_yearly_statistics)


@expected
def fiche_rome_codes(data):
    return entries_per_fiche(
        data,
        lambda node: [
            row
            for row in node.entries("CODES_ROME", "ROME", "CODE", "LIBELLE")
            if row[0]
        ],
    )


@expected
def fiche_correspondances(data):
    tags = "CORRESPONDANCES", "CORRESPONDANCE", "DESTINATION/NUMERO_FICHE"
    return entries_per_fiche(
        data, lambda node: dict.fromkeys(row for row in node.entries(*tags) if row[0])
    )


@expected
def fiche_publications(data):
    def iter_publications(node):
        for kind in ["GENERAL", "CREATION", "AUTRE"]:
            entries = node.entries(
                f"PUBLICATION_DECRET_{kind}",
                "PUBLICATION_JO",
                "TITRE",
                "DATE_PUBLICATION_JO",
            )
            yield from ((title, day_first(day)) for title, day in entries if title)

    return entries_per_fiche(data, iter_publications)


@expected
def feed_lost_records(data):
    latest_by_key = {(row.snapshot_date, row.node.number): row for row in data.feed}
    for row in data.feed:
        latest = latest_by_key[row.snapshot_date, row.node.number]
        metadata = (row.record_id, row.snapshot_date, row.file_name)
        if not row.node.number:
            yield *metadata, "no_number" if row.node else "ill_formed", None, None, None
        elif latest is not row:
            yield *metadata, "superseded", row.node.number, latest.record_id, latest.xml == row.xml


@expected
def feed_tag_census(data):
    def iter_descendants(element, *path):
        for child in element:
            yield "/".join([*path, child.tag]), len(child) == 0 and not trim_to_none(
                child.text
            )
            yield from iter_descendants(child, *path, child.tag)

    occurrences = [
        (row.snapshot_date, row.registry, *descendant, row.record_id)
        for row in data.feed
        if row.node
        for descendant in iter_descendants(row.node.element)
    ]
    for key, elements in group_by(occurrences, lambda element: element[:3]).items():
        yield *key, len(elements), len({element[4] for element in elements}), sum(
            element[3] for element in elements
        )


@expected
def feed_date_audit(data):
    def classify_date_format(text):
        if not re.fullmatch(r"\d\d/\d\d/\d{4}", day_first(text) or "", re.ASCII):
            return "other" if text else "missing"
        return (
            "impossible"
            if not parse_date(day_first(text))
            else "iso" if "-" in text[:10] else "day_first"
        )

    tags = [name.upper() for name in TEXT_COLUMNS if name.startswith("date_")]
    counts = Counter(
        (row.snapshot_date, tag, classify_date_format(row.node.value(tag)))
        for row in data.feed
        if row.node.number
        for tag in tags
    )
    return [(*key, count) for key, count in counts.items()]


def states_by_snapshot(data, columns) -> dict:
    return {
        day: {
            number: tuple(map(node.column, columns))
            for number, node in latest_by_number(rows).items()
        }
        for day, rows in data.snapshots.items()
    }


@expected
def snapshot_fiche_changes(data):
    columns = sorted(TEXT_COLUMNS)
    for (_, old), (day, new) in pairwise(states_by_snapshot(data, columns).items()):
        yield from ((day, number, "added", None) for number in new.keys() - old.keys())
        yield from (
            (day, number, "removed", None) for number in old.keys() - new.keys()
        )
        for number in old.keys() & new.keys():
            if changed_columns := [
                name
                for name, before, after in zip(columns, old[number], new[number])
                if before != after
            ]:
                yield day, number, "changed", ",".join(changed_columns)


@expected
def fiche_version_history(data):
    states = states_by_snapshot(
        data, ["intitule", "nomenclature_europe_niveau", "actif"]
    )
    next_snapshot = dict(pairwise(states))
    for number in latest_by_number(data.feed):
        versions = [
            (state, list(days))
            for state, days in groupby(states, lambda day: states[day].get(number))
            if state
        ]
        yield from number_rows(
            [
                (days[0], next_snapshot.get(days[-1]), *state)
                for state, days in versions
            ],
            number,
        )


@expected
def partner_churn(data):
    def get_partner_sirets(rows):
        nodes_by_number = group_by(loadable_records(rows), lambda node: node.number)
        return {
            key: {
                normalize_siret(entry[1]) for node in nodes for entry in node.partners
            }
            - {None}
            for key, nodes in nodes_by_number.items()
        }

    for (_, old), (day, new) in pairwise(
        (day, get_partner_sirets(rows)) for day, rows in data.snapshots.items()
    ):
        for key in old.keys() & new.keys():
            if old[key] != new[key]:
                yield day, key, len(new[key] - old[key]), len(old[key] - new[key]), len(
                    old[key] & new[key]
                )


@expected
def partner_rebuild_diff(data):
    stored = Counter(cells(row, PARTNER_COLUMNS) for row in data.partenaires)
    incoming = Counter(incoming_partners(data))
    return [
        (*key, stored[key], incoming[key])
        for key in stored | incoming
        if stored[key] != incoming[key]
    ]


@expected
def stale_fiches(data):
    last_seen = {row.node.number: row.snapshot_date for row in data.feed}
    current = latest_by_number(data.newest)
    for row in data.fiches:
        if row.numero_fiche not in current:
            yield row.numero_fiche, row.intitule, row.actif, last_seen.get(
                row.numero_fiche
            ), *data.child_counts(row.numero_fiche)


@expected
def csv_xml_reconciliation(data):
    csv_rows = {trim_to_none(row.numero_fiche): row for row in data.csv_standard}
    nodes = latest_by_number(data.newest)
    for number in (csv_rows.keys() ^ nodes.keys()) - {None}:
        yield number, "numero_fiche", number if number in csv_rows else None, (
            number if number in nodes else None
        )
    for number in csv_rows.keys() & nodes.keys():
        pairs = [
            (
                name,
                trim_to_none(getattr(csv_rows[number], name)),
                nodes[number].column(name),
            )
            for name in BASE_COLUMNS
        ]
        yield from ((number, *pair) for pair in pairs if pair[1] != pair[2])


@expected
def export_sync_lag(data):
    def parse_aware_timestamp(text):
        try:
            return (
                datetime.fromisoformat(text)
                if datetime.fromisoformat(text).tzinfo
                else None
            )
        except ValueError:
            return None

    entries = [
        entry
        for row in data.catalog_responses
        if row.http_status == 200
        for entry in catalog_entries(row)
    ]
    exports = [
        entry
        for entry in entries
        if (RNCP in entry.title or RS in entry.title)
        and entry.url
        and parse_aware_timestamp(entry.created_at)
    ]
    for url, url_entries in group_by(exports, lambda entry: entry.url).items():
        published = min(
            parse_aware_timestamp(entry.created_at) for entry in url_entries
        )
        run = min(
            (
                (row.synced_at, row.id)
                for row in data.sync_status
                if row.synced_at >= published
            ),
            default=None,
        )
        yield url, published, run and run[1], run and (run[0] - published) // timedelta(
            seconds=1
        )


def terms(text):
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    unaccented = [char for char in decomposed if unicodedata.category(char)[0] != "M"]
    return "".join(
        char if char.isalpha() or char in "0123456789" else " " for char in unaccented
    ).split()


@expected
def fiche_search_terms(data):
    blocks, postings = group_by(data.bloc_competences, lambda row: row.numero_fiche), []
    for row in data.fiches:
        texts = [
            row.intitule,
            row.type_emploi_accessibles,
            *[block.bloc_competences_libelle for block in blocks[row.numero_fiche]],
        ]
        counts = Counter(term for text in texts for term in terms(text))
        postings += [
            (term, row.numero_fiche, count, term in terms(row.intitule))
            for term, count in counts.items()
        ]
    doc_freqs = Counter(posting[0] for posting in postings)
    return [(*posting, doc_freqs[posting[0]]) for posting in postings]


@expected
def fiche_search_results(data):
    postings = fiche_search_terms(data)
    titles = {row.numero_fiche: row.intitule for row in data.fiches}
    doc_lengths = Counter(
        number for _, number, count, *_ in postings for _ in range(count)
    )
    by_term = group_by(postings, lambda posting: posting[0])
    avg_length = doc_lengths.total() / max(len(titles), 1)
    for query in {
        entry["libelle"]
        for row in data.fiches
        for entry in row.codes_rome or []
        if entry
    } - {None}:
        scores = Counter()
        for _, number, term_freq, _, doc_freq in (
            posting for term in set(terms(query)) for posting in by_term[term]
        ):
            idf = math.log(1 + (len(titles) - doc_freq + 0.5) / (doc_freq + 0.5))
            scores[number] += (
                idf
                * 2.2
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * doc_lengths[number] / avg_length))
            )
        top_matches = sorted(
            scores, key=lambda number: (-round(scores[number], 6), number)
        )[:10]
        yield from number_rows(
            [(number, titles[number], scores[number]) for number in top_matches], query
        )


def shortest_distances(start, neighbours: dict) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node) or []:
            if neighbour is not None and neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(nodes, edges) -> list[set]:
    neighbours = {node: [] for node in nodes}
    visited = set()
    components = []
    for src, dst in edges:
        neighbours.setdefault(src, []).append(dst)
        neighbours.setdefault(dst, []).append(src)
    for node in nodes:
        if node not in visited:
            components.append(set(shortest_distances(node, neighbours)))
            visited |= components[-1]
    return components


def links_and_active(data) -> tuple[dict, set]:
    links = {row.numero_fiche: row.correspondances or [] for row in data.fiches}
    return links, {row.numero_fiche for row in data.fiches if row.actif == "ACTIVE"}


@expected
def equivalence_groups(data):
    links, active = links_and_active(data)
    for component in connected_components(
        links, [(src, dst) for src in links for dst in links[src] if dst in links]
    ):
        summary = min(component), len(component), len(component & active)
        yield from ((number, *summary) for number in component)


@expected
def nearest_active_successor(data):
    links, active = links_and_active(data)
    for number in links.keys() - active:
        hops, successor = min(
            (
                (hops, dst)
                for dst, hops in shortest_distances(number, links).items()
                if dst in active
            ),
            default=(None, None),
        )
        yield number, successor, hops


@expected
def correspondance_closure(data):
    links, _ = links_and_active(data)
    return [
        (number, dst, hops, dst in links)
        for number in links
        for dst, hops in shortest_distances(number, links).items()
        if hops
    ]


@expected
def partner_identity_resolution(data):
    edges = [
        (row.id, match_key)
        for row in data.partenaires
        for match_key in [
            ("siret", normalize_siret(row.siret_partenaire)),
            ("name", normalize_name(row.nom_partenaire)),
        ]
    ]
    for component in connected_components(
        [row.id for row in data.partenaires], [edge for edge in edges if edge[1][1]]
    ):
        ids = {node for node in component if isinstance(node, int)}
        summary = (
            min(ids),
            len(ids),
            sum(kind == "siret" for kind, _ in component - ids),
        )
        yield from ((row_id, *summary) for row_id in ids)


@expected
def stream_archive_ingest(data):
    for file in data.files(".zip"):
        nodes = parse_first_document(file.content).every(".//FICHE")
        yield from number_rows(
            [(file.url, node.number, node.column("intitule")) for node in nodes],
            file.file_id,
        )


@expected
def stream_fiche_upsert(data):
    for number, rows in group_by(data.feed, lambda row: row.node.number).items():
        if number:
            yield number, rows[-1].snapshot_date, rows[-1].record_id, *map(
                rows[-1].node.column, ["intitule", "actif"]
            ), len(rows)


@expected
def stream_hourly_volumes(data):
    windows = group_by(
        data.feed,
        lambda row: (
            row.received_at.replace(minute=0, second=0, microsecond=0),
            row.registry,
        ),
    )
    for key, rows in windows.items():
        late_count = sum(row.received_at.date() > row.snapshot_date for row in rows)
        yield *key, len(rows), len(rows) - len(
            loadable_records(rows)
        ), late_count, count_children(loadable_records(rows))[1]


@expected
def stream_status_changes(data):
    status = {
        row.numero_fiche: row.actif
        for row in data.fiches
        if row.actif in ("ACTIVE", "INACTIVE")
    }
    for day, rows in data.snapshots.items():
        observed = {
            number: node.column("actif")
            for number, node in latest_by_number(rows).items()
            if node.value("ACTIF") in ("Oui", "Non")
        }
        yield from (
            (number, day, status[number], current)
            for number, current in observed.items()
            if status.get(number, current) != current
        )
        status |= observed


@expected
def stream_snapshot_sync(data):
    overview, applied = {
        row.numero_fiche: (row.intitule, row.actif, None) for row in data.fiches
    }, []
    for _, day in sorted(
        (max(row.received_at for row in rows), day)
        for day, rows in data.snapshots.items()
    ):
        if loadable_records(data.snapshots[day]) and all(
            day > applied_day for applied_day in applied
        ):
            applied.append(day)
            overview |= {
                key: (node.column("intitule"), node.column("actif"), day)
                for key, node in latest_by_number(data.snapshots[day]).items()
            }
    nodes_by_number = group_by(
        loadable_records(data.snapshots[applied[-1]]) if applied else [],
        lambda node: node.number,
    )
    return [
        (
            key,
            *values,
            *(
                count_children(nodes_by_number[key])
                if applied
                else data.child_counts(key)
            ),
        )
        for key, values in overview.items()
    ]


@expected
def stream_scheduled_sync(data):
    def get_trigger_time(rows):
        completed_at = max(row.received_at for row in rows)
        midnight = completed_at.replace(hour=0, minute=0, second=0, microsecond=0)
        return next(
            trigger
            for hour in (6, 18, 30)
            if (trigger := midnight + timedelta(hours=hour)) >= completed_at
        )

    exports = group_by(
        sum(data.snapshots.values(), []), lambda row: (row.registry, row.snapshot_date)
    )
    triggers = {key: get_trigger_time(rows) for key, rows in exports.items()}
    status = {row.numero_fiche: row.actif for row in data.fiches}
    child_counts = counts_after_sync(data, [])[1:]
    for trigger in sorted(set(triggers.values())):
        days = {
            registry: max(
                (
                    day
                    for (name, day), due in triggers.items()
                    if name == registry and due <= trigger
                ),
                default=None,
            )
            for registry in ("RNCP", "RS")
        }
        nodes = (
            [node for key in days.items() for node in loadable_records(exports[key])]
            if all(days.values())
            else None
        )
        if nodes:
            status = status | {node.number: node.column("actif") for node in nodes}
            child_counts = count_children(nodes)
        outcome = (
            "missing_export" if nodes is None else "synced" if nodes else "no_records"
        )
        yield trigger, *days.values(), outcome, len(status), list(
            status.values()
        ).count("ACTIVE"), *child_counts
