"""Generate synthetic, low-cardinality input tables with frequent ties, value changes and nulls."""

import random
from datetime import UTC, datetime, timedelta

START = datetime(2022, 1, 31, 23, 30, tzinfo=UTC)

# These IDs do not sort chronologically, and some are edge cases for directory names.
BATCH_IDS = [
    "b9",
    "007",
    "",
    "a/b=c %41",
    "B1",
    "b2",
    "é",
    "b3",
    "it's",
    "b0",
    "z",
    "b5",
    "y",
    "b7",
]
RUN_DAYS = [0, 0, 29, 30, 150, 150, 300, 394, 500, 529, 700, 759, 880, 900]

LOCATIONS = [f"L{n}" for n in range(30)] + ["l1", "L1 ", "", "R3"]
REGISTRY_IDS = [f"R{n}" for n in range(45)]
COUNTRIES = ["Norland"] * 5 + ["Sudia"] * 2 + ["NORLAND", ""]
CITIES = ["Aby", "Aby", "Bron", "", None]
ADDRESSES = ["1 Mill Way", "12 Mill Way", "Mill Way 1", "7 Straße 𠀋", "", None]
WORDS = ["Acme", "Acne", "Zeta", "Labs", "Lab", "GmbH", "Pharmaceuticals", "𠀋布", "A"]
TYPES = ["GMPC"] * 4 + ["GMPNC"] * 3 + ["gmpnc", "APIREG", "AUDIT", ""]
DATES = [
    *(f"2023-0{month}-{day}" for month in (1, 2, 3) for day in (10, 11, 28)),
    "2023-01-10T23:30:00-02:00",
    "2023-01-11 00:45+03:00",
    "2023-02-28 14:05",
]
INVALID_DATES = [
    "2023-02-30",
    "2023",
    "",
    " 2023-01-10",
    "2023-01-10\n",
    "2023-01-10 24:00",
    None,
]
REGIONS = ["North", "North", "South", None]
SCOPES = [f"s{n}" for n in range(12)]


def generate_input_tables(seed):
    """Generate random input rows, keyed by table name. Export files are not included."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_null(value):
        return value if rng.random() < 0.96 else None

    def random_name():
        return pick([" "] * 6 + ["\t", "  ", "-"]).join(
            rng.choices(WORDS, k=pick([0, 1, 2, 2, 3, 3, 5]))
        )

    def random_date():
        return pick(DATES if rng.random() < 0.93 else INVALID_DATES)

    def random_location():
        return "L0" if rng.random() < 0.3 else pick(LOCATIONS)

    def random_timestamp():
        return START + timedelta(days=pick([0, 1, 400, 401]))

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    runs = [
        {
            "ingestion_batch_id": batch_id,
            "source": pick(["regulator", "regulator", "mirror"]),
            "run_ts": START + timedelta(days=days),
            "is_full_snapshot": rng.random() < 0.55,
        }
        for batch_id, days in zip(BATCH_IDS, RUN_DAYS)
    ]
    documents = {str(n * 7): (random_location(), pick(TYPES)) for n in range(110)} | {
        "": ("L2", "GMPNC")
    }
    batches = rng.sample(runs, len(runs) - 2) + [
        {"ingestion_batch_id": "stray", "source": "mirror"}
    ]
    raw_exports = []
    for batch in batches:
        for i, doc_ref in enumerate(rng.choices(list(documents), k=pick([5, 90, 200]))):
            location_id, doc_type = documents[doc_ref]
            raw_exports.append(
                {
                    "ingestion_batch_id": batch["ingestion_batch_id"],
                    "source": pick([batch["source"]] * 20 + ["annex", None]),
                    "source_file": "xyz"[i % 3],
                    "row_ord": i // 3,
                    "doc_ref": maybe_null(doc_ref),
                    "document_type": maybe_null(pick([doc_type] * 5 + [pick(TYPES)])),
                    "location_id": maybe_null(
                        pick([location_id] * 8 + [random_location()])
                    ),
                    "organisation_id": pick(
                        [None, None, "", "L3", *(f"O{n}" for n in range(20))]
                    ),
                    "site_name": maybe_null(random_name()),
                    "address_1": pick(ADDRESSES),
                    "address_2": pick([None] * 8 + ['a "gate"\\\n\t']),
                    "city": pick(CITIES),
                    "country": maybe_null(pick(COUNTRIES)),
                    "inspection_end_date": random_date(),
                    "issue_date": random_date(),
                    "last_updated_date": pick([random_date(), random_date(), None]),
                }
            )
    raw_exports += [
        row | {"source_file": f"copy of {row['source_file']}"}
        for row in raw_exports[::9]
    ]

    registry = [
        {
            "registry_site_id": registry_id,
            "location_id": pick([*LOCATIONS[:22], None, None, None, "", "L99"]),
            "canonical_name": maybe_null(random_name()),
            "canonical_address": pick(ADDRESSES),
            "city": pick(CITIES),
            "country": maybe_null(pick(COUNTRIES)),
            "region": pick(REGIONS),
            "scopes": maybe_null(
                rng.choices([*SCOPES, None], k=pick([0, 2, 4, 6, 6, 40]))
            ),
        }
        for registry_id in REGISTRY_IDS
    ]
    audit_dates = ["05/03/2024"] * 12 + [
        "29/02/2024",
        "30/02/2024",
        "5/3/2024",
        "2024-03-05",
        None,
    ]
    audits = [
        {
            "record_id": record_id,
            "report_ref": maybe_null(str(rng.randrange(40))),
            "report_type": maybe_null(pick(["AUDIT", "AUDIT", "VISIT"])),
            "location_id": pick([None, random_location()]),
            "facility_name": maybe_null(random_name()),
            "facility_country": maybe_null(pick(COUNTRIES)),
            "audited_on": pick(audit_dates),
            "reported_on": pick(audit_dates),
            "severity": pick(["minor", None]),
            "remarks": pick([None, 'said "no"\r\n']),
            "received_at": random_timestamp(),
        }
        for record_id in range(70)
    ]
    decisions = [
        "merge",
        "link",
        "separate",
        "separate",
        "separate",
        "defer",
        "Merge",
        None,
    ]
    reviews = [
        {
            "review_id": review_id,
            "location_id": pick([*LOCATIONS, "L99"]),
            "registry_site_id": pick([*REGISTRY_IDS[:20], "R99", None]),
            "site_name": maybe_null(random_name()),
            "address_1": pick(ADDRESSES),
            "city": pick(CITIES),
            "decision": pick(decisions),
            "decided_at": random_timestamp(),
        }
        for review_id in range(120)
    ]
    receipts = [
        {
            "receipt_id": receipt_id,
            "source_document_id": maybe_null(pick(list(documents))),
            "status": pick(
                ["sent", "sent", "failed", "failed", "queued", "SENT", None]
            ),
            "received_at": random_timestamp(),
        }
        for receipt_id in range(250)
    ]
    accounts = [
        {
            "client_id": client_id,
            "grace_months": pick([None, -1, 0, 0, 1, 6, 24]),
            "regions": pick([None, [], ["North"], ["North", "South", "North", None]]),
            "channels": pick([None, [], ["push", "push"], ["email", "fax", None]]),
        }
        for client_id in range(-1, 14)
    ]
    client_sites = [
        {
            "client_id": rng.randrange(-1, 16),
            "location_id": maybe_null(pick([random_location()] * 9 + ["L99"])),
        }
        for _ in range(180)
    ]
    nodes = [*LOCATIONS, *(f"X{n}" for n in range(15))]
    supply_links = [
        {
            "upstream_location_id": maybe_null(pick(nodes)),
            "downstream_location_id": maybe_null(pick(nodes)),
        }
        for _ in range(80)
    ]
    notification_receipts = [
        {
            "receipt_id": receipt_id,
            "source_document_id": maybe_null(pick(list(documents)[:12])),
            "detected_in_batch_id": pick(BATCH_IDS),
            "recipient_type": pick(["internal", "client", "client", "Client", None]),
            "client_id": maybe_null(rng.randrange(-1, 5)),
            "channel": pick(["email", "email", "push", "dashboard", "fax", None]),
            "status": pick(
                ["sent", "sent", "failed", "failed", "queued", "SENT", None]
            ),
            "received_at": random_timestamp(),
        }
        for receipt_id in range(9000)
    ]
    offers = [
        {
            "offer_id": offer_id,
            "client_id": maybe_null(rng.randrange(-1, 16)),
            "location_id": maybe_null(random_location()),
            "alternative_location_id": maybe_null(pick(nodes)),
            "taken_up": pick([True, False, None]),
            "offered_at": random_timestamp(),
        }
        for offer_id in range(200)
    ]
    accepted_types = ["GMPC", "GMPNC", "AUDIT", "APIREG", "APIREG", None]
    return {
        "raw_exports": raw_exports,
        "ingest_runs": runs,
        "accepted_types": [{"document_type": doc_type} for doc_type in accepted_types],
        "site_registry": registry,
        "audit_records": with_duplicates(audits),
        "match_reviews": with_duplicates(reviews),
        "delivery_receipts": with_duplicates(receipts),
        "notification_receipts": with_duplicates(notification_receipts),
        "recommendation_outcomes": with_duplicates(offers),
        "client_accounts": accounts,
        "client_sites": with_duplicates(client_sites),
        "supply_links": with_duplicates(supply_links),
    }
