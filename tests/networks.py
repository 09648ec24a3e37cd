"""Synthetic clinic network test data, as rows keyed by table name. All records are fictional."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from slotwise.schema import TABLES

STATUSES = (
    *("attended", "Completed", " COMPLETE ", "checked-in", "Checked In"),
    *("no_show", "NO-SHOW", "No Show", "noshow", "cancelled ", "Canceled", "cancel"),
    *("Late Cancelled", "late-canceled", "late_cancel"),
    *(
        "no  show",
        "\tattended",
        "attended\xa0",
        "attended ",
        "reporté",
        "REPORTE",
        "",
        "  ",
        None,
    ),
)
CHANNELS = (
    *(
        "web",
        "Online",
        "mobile app",
        "mobile-app",
        "MOBILE",
        "app",
        "phone",
        "Phone Call",
    ),
    *(
        "Call Center",
        "referral",
        "doctor_referral",
        "Walk-in",
        "walk in",
        " front desk ",
    ),
    *("téléphone", "telephone", "web\t", "", None),
)
REASONS = (
    None,
    None,
    "",
    " ",
    " Illness ",
    "illness",
    'said "no", twice',
    "a\\b\nc 📚",
    "NULL",
)
PAYMENTS = ("paid", " Paid ", "RÉGLÉ", "paid\xa0", "on hold", "", "  ", None)
FEES = ("80.00", "80.00", "120.55", "0.00", "-15.25", "999999.99", None)


def slot(slot_id, start, minutes=30, doctor=1, clinic=1, specialty=1, available=1):
    start = datetime.fromisoformat(str(start))
    time_fields = (
        start,
        start + timedelta(minutes=minutes),
        start.date(),
        start.hour,
        f"{start:%A}",
    )
    return (slot_id, doctor, clinic, specialty, *time_fields, available)


def make_booking(
    appointment_id, slot_id, booked_at, status="attended", patient=1, fee="100.00"
):
    return (
        appointment_id,
        slot_id,
        patient,
        booked_at,
        status,
        None,
        "paid",
        fee,
        "web",
    )


def make_small_network():
    """Build a network of nine slots and ten feed rows, small enough to verify results by hand."""
    second_doctor = {"doctor": 2, "clinic": 2, "specialty": 2}
    return {
        "clinics": [
            (1, "North", "Alpha", "R1", "2020-01-01"),
            (2, "South", "Beta", "R1", "2021-01-01"),
        ],
        "specialties": [(1, "Heart", "200.00", 45), (2, "Skin", "100.00", 30)],
        "doctors": [
            (1, "Dr. A", 1, 1, "full_time", "2022-01-01", None),
            (2, "Dr. A", 2, 2, "part_time", "2022-01-01", None),
        ],
        "patients": [
            (1, "returning", "2020-05-01", "35-49", "Alpha"),
            (2, "first_time", "2024-12-01", "18-34", "Beta"),
        ],
        "slots": [
            slot(1, "2025-01-06 11:00", 45),
            slot(2, "2025-01-06 12:00", 45),
            slot(3, "2025-01-10 16:00", **second_doctor),
            slot(4, "2025-01-10 17:00", available=0, **second_doctor),
            slot(5, "2025-02-03 08:00", 45),
            slot(6, "2025-04-04 09:00", **second_doctor),
            slot(7, "2025-05-05 09:00", 45),
            slot(8, "2025-06-06 09:00", **second_doctor),
            slot(9, "2025-07-07 09:00", 45, available=0),
        ],
        "appointments_raw": [
            (101, 1, 1, "2025-01-01 18:45:00", "NO-SHOW", None, "paid", None, "WEB"),
            (101, 1, 1, "2025-01-01 18:45:00", "no-show", None, None, "210.00", "Web"),
            (
                102,
                2,
                2,
                "2024-12-07 08:00:00",
                "Completed",
                None,
                "  ",
                "190",
                "mobile app",
            ),
            (
                102,
                2,
                2,
                "2024-12-07 08:00:00",
                "Completed",
                None,
                " Paid ",
                "190",
                "mobile app",
            ),
            (
                103,
                3,
                1,
                "2025-01-09 23:59:00",
                "Late Cancelled",
                "",
                "kept",
                None,
                "Walk-in",
            ),
            (
                104,
                4,
                2,
                "2025-01-12 09:00:00",
                "rescheduled",
                None,
                None,
                "90",
                "mobile-app",
            ),
            (
                105,
                5,
                1,
                "2025-01-24 10:00:00",
                "cancelled ",
                " Ill ",
                "repaid",
                200,
                "Call Center",
            ),
            (
                106,
                5,
                2,
                "2025-01-31 10:00:00",
                "noshow",
                None,
                "unpaid",
                "155",
                "doctor_referral",
            ),
            (
                107,
                6,
                1,
                "2025-04-04 08:00:00",
                "checked-in",
                None,
                "paid",
                "100",
                "front desk",
            ),
            (108, 7, 2, "2025-04-13 08:00:00", "late_cancel", None, None, "50", None),
        ],
    }


def make_edge_case_network(seed=7):
    """Build a few thousand rows with skew, orphans, duplicate names, ties, extreme IDs and dirty text."""
    rng = random.Random(seed)
    default_date = "2020-01-01"
    network = {
        "clinics": [
            (clinic_id, name, "Alpha", "R1", default_date)
            for clinic_id, name in enumerate(
                ["North", "North", 'Sün, "East"', "New", "Idle"], start=1
            )
        ],
        "specialties": [
            (1, "Heart", "200.00", 45),
            (2, "Women's Skin", "99.95", 30),
            (3, "Feet", "50.05", 30),
            (4, "Unbooked", "10.00", 15),
        ],
        "doctors": [
            (1, "Dr. A", 1, 1, "full_time", default_date, None),
            (2, "Dr. A", 2, 2, "part_time", "2025-02-11", "2025-03-20"),
            (-3, "Dr. É", 3, 3, "contract", default_date, "2024-01-01"),
            (2**63 - 1, "Dr. Z", 3, 2, "full_time", default_date, None),
            (5, "Dr. Locum", 1, 1, "Full_Time", default_date, None),
            (6, "Dr. Lost", 1, 99, "part_time", "2030-01-01", None),
        ],
        "patients": [
            (
                patient_id,
                rng.choice(["first_time", "returning", "First_Time"]),
                default_date,
                "30-44",
                "Alpha ",
            )
            for patient_id in range(1, 200)
        ],
        "slots": _make_edge_case_slots(rng),
    }
    feed = _make_edge_case_feed(rng, network["slots"])
    month_by_slot = {row[0]: row[6].month for row in network["slots"]}
    late_rows = [row for row in feed[:600] if month_by_slot.get(row[1], 2) == 2]
    network["appointments_raw"] = feed[600:] + late_rows[:30]
    network["appointments_delta"] = [
        *late_rows,
        make_booking(1, 9001, "2025-05-01 09:00:00", patient=999),
    ]
    network["csv_lines"] = _make_edge_case_lines(rng)
    return network


def make_delivery_lines(deliveries):
    """Build ``csv_lines`` rows from ``{delivery_id: network}``. String rows are used verbatim."""
    lines = []
    for delivery_id, network in deliveries.items():
        for table in TABLES:
            rows = [table.columns, *network.get(table.name, [])]
            for line_no, row in enumerate(rows, start=1):
                text = row if isinstance(row, str) else _format_csv_line(row)
                lines.append(
                    (len(lines) + 1, delivery_id, f"{table.name}.csv", line_no, text)
                )
    return lines


def _format_csv_line(row, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()


def _make_edge_case_slots(rng):
    doctor_assignments = {
        1: (1, 1),
        2: (2, 2),
        -3: (3, 3),
        2**63 - 1: (3, 2),
        99: (1, 1),
    }
    slots = []
    for slot_id in range(1, 2001):
        doctor = rng.choices(list(doctor_assignments), [40, 20, 20, 19, 1])[0]
        clinic, specialty = doctor_assignments[doctor]
        if rng.random() < 0.05:
            clinic = rng.choice([1, 2, 3, 99])
            specialty = rng.choice([1, 2, 3, 99])
        start = datetime(2025, 1, 1, rng.randint(7, 19), rng.choice([0, 30]))
        start += timedelta(days=rng.choice([*range(70), *range(325, 345)]))
        minutes = rng.choices([30, 45, 0, -30, 1, 1500], [50, 44, 1, 1, 2, 2])[0]
        row = slot(
            slot_id, start, minutes, doctor, clinic, specialty, int(rng.random() < 0.93)
        )
        if rng.random() < 0.02:
            row = (*row[:6], date(2025, 2, 28), 12, "friday", row[9])
        slots.append(row)
    return [
        *slots,
        slot(9001, "2025-06-02 09:00", clinic=4, specialty=4),
        slot(9002, "2025-07-07 09:00", clinic=4, specialty=4, available=0),
        # Slot 9003 starts in the daylight saving time gap; slot 9004 lasts about 5,000 years.
        slot(9003, "2025-03-09 02:30", 45),
        slot(9004, "2025-03-25 23:00", 60 * 24 * 365 * 5000, doctor=2),
    ]


def _make_edge_case_feed(rng, slots):
    def make_feed_row(key):
        return (*key, *map(rng.choice, (STATUSES, REASONS, PAYMENTS, FEES, CHANNELS)))

    bookable_slots = slots[:2000]
    weights = [1 if row[1] == 1 else 0.3 for row in bookable_slots]
    keys = []
    for index, row in enumerate(
        rng.choices(bookable_slots, weights, k=1900) + [bookable_slots[0]] * 40
    ):
        patient = 1 if rng.random() < 1 / 3 else rng.randint(2, 203)
        lead_time = timedelta(
            days=rng.randint(-2, 45 if row[3] == 1 else 25), hours=rng.randint(0, 3)
        )
        appointment_id = 2**40 + (
            rng.randint(0, index) if rng.random() < 0.2 else index
        )
        keys.append(
            (
                appointment_id,
                row[0] if rng.random() < 0.98 else -1,
                patient,
                row[4] - lead_time,
            )
        )
    feed = [
        make_feed_row(key) for key in keys + rng.choices(keys, k=500) + [keys[1]] * 900
    ]
    feed += rng.choices(feed, k=100)
    rng.shuffle(feed)
    return feed


def _make_edge_case_lines(rng):
    # Synthetic malformed and boundary values. Some are valid for certain columns.
    edge_case_values = (
        *(
            "",
            '""',
            " ",
            "01",
            "002",
            "-0",
            "+1",
            " 1",
            "1.0",
            "77",
            "128",
            "-128",
            "x" * 41,
        ),
        *(
            "2147483648",
            "9223372036854775807",
            "9223372036854775808",
            "0" * 30 + "1",
            "١",
        ),
        *(
            "85.",
            "85.555",
            "1000000.00",
            "-999999.99",
            "1e2",
            "2025-02-30",
            "2024-02-29",
        ),
        *("2025-1-5", "0000-01-01", "2025-03-09 02:30:00", "2025-01-05 24:00:00"),
        *(
            "2025-01-05 10:00:60",
            "2025-01-05T10:00:00",
            "HÉART",
            "Heart ",
            "📚" * 40,
            "y" * 9000,
        ),
        *(
            '"open',
            'mid"dle',
            '"a"b',
            '"a,""b"""',
            "one,two",
            ' "a"',
            '"' + 'z""' * 4000 + '"',
        ),
    )
    deliveries = {
        1: make_small_network(),
        2: {},
        3: {"clinics": make_small_network()["clinics"]},
    }
    for delivery_id in range(4, 260):
        network = make_small_network()
        rows = network[rng.choice(list(network))]
        index = rng.randrange(len(rows))
        fields = _format_csv_line(
            rows[index], rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).split(",")
        fields[rng.randrange(len(fields))] = rng.choice(edge_case_values)
        rows[index : index + rng.randint(0, 1)] = [",".join(fields), ""]
        deliveries[delivery_id] = network
    return [*make_delivery_lines(deliveries), (0, 999, "notes.txt", 2, "1,not a table")]
