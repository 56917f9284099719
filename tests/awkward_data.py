"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the corrupted log and CSV lines. Values are sampled from short
lists with a fixed seed, so ties, duplicates and collisions are common.
"""

import random
from datetime import UTC, datetime, timedelta

from gridhaul.schemas import TABLES

WORKFLOWS = ["busy"] * 5 + ["Busy", "calm", "calm.2"]
# Link labels collide for "A" + "b-s1.xa" and "A-b" + "s1.xa", and "X" is both a site and an SE.
SITES = ["A", "A", "A-b", "X", "É"]
SES = [
    "s1.xa",
    "s1.xa",
    "b-s1.xa",
    "s1.xb",
    "s2.xa:8446",
    "vault00.hub.xa",
    "X",
    'q"<&>.xa',
]
HOSTS = [
    "wn-007.a.xa",
    "wn-7.a.xa",
    "wn-007.b.xb",
    "r2wn-08.a.xa",
    "plain.a.xa",
    "w_1.a.xa",
    f"n{'9' * 22}.a.xa",
    "bare1",
]
LOGGED_NAMES = [
    *HOSTS[:4],
    "wn-007",
    "wn-7",
    "wn-007.a",
    "plain.q",
    "odd.",
    "w.1",
    "lost.zz",
]
TIMES_MS = [
    -70000,
    -15,
    0,
    5,
    15,
    985,
    990,
    1000,
    1005,
    1100,
    1110,
    1500,
    2500,
    6010,
    61230,
]
START = datetime(2024, 2, 25, 23, 59, 30, tzinfo=UTC)

LOG_LINES = [
    ["START date is {ts}", "START date is {ts} ", "x START date", "START date is +5"],
    ["JOBID={job}", "JOBID=x={job}", "JOBID=", "JOBID={job} ", "PARENT_JOBID=1"],
    ["HOSTNAME={host}", "HOSTNAME=", " HOSTNAME=indented", "HOSTNAME={host}\r"],
    ["SITE_NAME={site}", "SITE_NAME=", "SITE_NAME=a=b", "x\rSITE_NAME=late"],
    ["DPM_HOST={se}", "DPM_HOST="],
    [
        "VO_BIOMED_DEFAULT_SE={se}",
        "VO_BIOMED_DEFAULT_SE=DPM_HOST",
        "VO_BIOMED_DEFAULT_SE=",
    ],
    [
        "--- uname ---\nLinux {name} 4.4",
        "uname\n \tLinux\t{name}",
        "uname\n",
        "uname\nLinux",
    ],
    [
        "  NetSpeed = 10Gbps",
        "NetSpeed = unknown",
        "eth0 NetSpeed -1Mbps",
        "NetSpeed = 5bps",
    ],
    ["processor\t: 0\nprocessor\t: 1", "processor processor", "Processor"],
    ["bogomips\t: 4805.00", "bogomips", "xbogomips ", "BogoMIPS : 1"],
    [
        "[i] UploadCommand=lcg-cr Source=h Destination={se} Size=12 Time={ms}ms",
        "[i] UploadCommand=lcg-cr Source=h Destination=:1 Size=012 Time={ms}",
    ],
    [
        "[i] UploadCommand=lcg-cr Source=h Destination={se}\tSize={size} Time={ms}ms (retry)",
        "[i] UploadCommand=lcg-cr Source=h Destination= Size=big Size=3 Time=msms",
        "[i] UploadCommand=lcg-rep Source={se} Destination={se} Size={size} Time={ms}ms",
        "[i] UploadCommand=lcg-rep DownloadCommand=lcg-cp Source= Destination=x Size=1 Time=1ms",
    ],
    *[
        [
            "[i] lcg-cp -v --connect-timeout 1 file:/a/{file}\nok\n"
            "[i] DownloadCommand=lcg-cp Source=first {se} Destination=h Size={size} Time={ms}ms",
            "[i] lcg-cp -v --connect-timeout 1 file:/a/{file}\n\n[i] CacheCommand=cp Size={size}",
            "[i] lcg-cp -v --connect-timeout 1 {file}\nok\nDownloadCommand= Size=7",
            "[i] lcg-cp -v --connect-timeout 1 /{file}\nfailed\nSize=-1",
            "DownloadCommand=lcg-cp Source={se} Destination=h Size={size} Time={ms}ms\r",
            f"DownloadCommand=lcg-cp Source={{se}}Destination=h Size={'9' * 20} Time=1ms",
        ]
    ]
    * 3,
    ["[i] Input download time: 12 seconds", "[i] Input download time: n/a seconds"],
    [
        "[i] Execution time: 30\tseconds ",
        "[i] Execution time:",
        "é\N{LINE SEPARATOR}JOBID=9",
    ],
    ["[i] Results upload time: -3 seconds", "[i] Results upload time: 1.5 seconds"],
    [
        "[i] Total running time: 40 seconds",
        "[i] Total running 7 s\n[i] Total running time: 21 seconds",
        "[i] Total running ti",
        "[i] Total running time:",
    ],
]

CSV_INVALID_VALUES = [
    "",
    "null",
    "NULL",
    "+1",
    " 1",
    "1.0",
    "-5",
    "7",
    "3000000000",
    "9" * 20,
    '"',
    "a,b c",
]
CSV_MALFORMED_LINES = [
    "",
    "Timestamp,JobId",
    "JobId Command",
    "disk full",
    ",,",
    ",5,a",
    "p,,a",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {**_generate_raw_tables(rng), **_generate_archive_tables(rng)}
    tables["csv_lines"] = _generate_csv_lines(rng, tables)
    tables["host_suffixes"] = [("xa",), ("xb ",), ("xa",), ("aqa",)]
    assert set(tables) == set(TABLES)
    return tables


def _maybe_null(rng: random.Random, value, null_rate: float = 0.04):
    return None if rng.random() < null_rate else value


def _generate_log(rng: random.Random, job_id: int) -> str:
    lines = []
    for templates in LOG_LINES:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2])):
            template = templates[0] if rng.random() < 0.75 else rng.choice(templates)
            lines.append(
                template.format(
                    ts=rng.choice([1704067200, 1709251200, 1709251201]),
                    job=job_id,
                    host=rng.choice(HOSTS),
                    name=rng.choice(LOGGED_NAMES),
                    site=rng.choice(["a", "A", "é"]),
                    se=rng.choice(SES[:5]),
                    size=rng.choice([0, 11, 12, 5000]),
                    ms=rng.choice(TIMES_MS),
                    file=rng.choice(
                        ["a.zip", "owner_a.zip", "owner_bowner_.zip", "模型", ""]
                    ),
                )
            )
    return "\n".join(lines) + rng.choice(["", "\n", "\n\n"])


def _generate_raw_tables(rng: random.Random) -> dict[str, list[tuple]]:
    log_files = [
        ("only-logs", "gate.sh-0.sh.out", START, ""),
        ("only-logs", "gate.sh-1.sh.out", START, "\n"),
        ("no-logs", "gate.sh-0.sh.err", START, _generate_log(rng, 0)),
    ]
    jobs = [
        ("only-jobs", 1, "gate.sh", "n.xa", None, *[None] * 5, "COMPLETED", "gate.sh-1")
    ]
    for job_id in range(120):
        workflow = rng.choice(WORKFLOWS)
        command = rng.choice(["gate.sh"] * 4 + ["merge.sh"])
        name = f"{command}-{job_id}"
        for suffix in rng.choice(
            [[".sh.out"]] * 8 + [[], [".sh.out", "-copy.sh.out", ".SH.OUT"]]
        ):
            log_files.append(
                (workflow, name + suffix, START, _generate_log(rng, job_id))
            )
        timestamp = START + timedelta(days=rng.choice([0, 0, 7]))
        phase_timestamps = []
        for _ in range(5):
            timestamp += timedelta(
                milliseconds=rng.choice([-2500, 0, 200, 900, 10000, 20100])
            )
            phase_timestamps.append(_maybe_null(rng, timestamp))
        node = rng.choice([*HOSTS, None, "null", "NULL", "Null"])
        site = rng.choice(["a", "A", "b", None, "null", "NULL", "Null"])
        status = rng.choice(
            ["COMPLETED"] * 6 + ["completed", "ERROR", "STALLED", "RUNNING"]
        )
        log_name = rng.choice([name] * 9 + ["gate.sh-2"])
        jobs.append(
            (workflow, job_id, command, node, site, *phase_timestamps, status, log_name)
        )
    return {"job_logs": log_files, "jobs_raw": jobs}


def _generate_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def pick_or_null(*choices):
        return _maybe_null(rng, rng.choice(choices), 0.03)

    dumps, transfers = [], []
    for job_id in range(-3, 110):
        workflow, job_type = rng.choice(WORKFLOWS), rng.choice(
            ["gate"] * 6 + ["merge", "other"]
        )
        host, site = rng.choice(HOSTS), rng.choice(SITES)
        ts = rng.choice([1708905599, 1709251200])
        if rng.random() < 0.93:
            times = [pick_or_null(-11, 0, 0, 1, 2, 10, 20, 400) for _ in range(9)]
            dumps.append(
                (
                    workflow,
                    job_id,
                    f"{job_type}.sh",
                    host,
                    pick_or_null(site),
                    *times,
                    f"l{job_id}",
                )
            )
        transfer_types = [0, 1, 2, 2, 2] + (job_type == "merge") * [1, 2, 2, 2]
        for up_down in rng.choice(
            [transfer_types] * 5
            + [transfer_types * 2, transfer_types[:2], [*transfer_types[1:], 3, 7], []]
        ):
            endpoints = [pick_or_null(host), pick_or_null(*SES)][
                :: -1 if up_down == 2 else 1
            ]
            size, time_ms = pick_or_null(
                -4, 0, 11, 12, 5000, 5000, 3_000_000_000
            ), pick_or_null(*TIMES_MS)
            seq = 3 * len(transfers) - 20
            row = (
                pick_or_null(ts),
                pick_or_null(job_id),
                *endpoints,
                size,
                time_ms,
                job_type,
                pick_or_null(site),
                up_down,
            )
            transfers.append((workflow, seq, *row))

    workers = [
        (
            rng.choice([*WORKFLOWS[:-1], "only-workers"]),
            pick_or_null(None, -1, 5, 6, 7),
            pick_or_null(*HOSTS[1:], "wn-007.c.xa"),
            rng.choice([0, 2, 2, 8]),
            rng.choice(
                [
                    "4805.00Mf",
                    "4815Mf",
                    "4805.001Mf",
                    "4650.00Mf",
                    "Mf",
                    "1e3Mf",
                    "5.Mf",
                ]
            ),
            rng.choice(["1000Mbps", "1Gbps", "-1Mbps", "UnknownMbps", "2.5Gbps"]),
            pick_or_null(None, *SITES[:-1]),
            pick_or_null("xa", "xb"),
            pick_or_null(None, *SES[:3]),
        )
        for _ in range(70)
    ]
    locations = None, "", ":s1.xa::s1.xa", "1.xa:X", "s2.xa"
    catalog = [
        (workflow, f"inputs/{job_type}/{name}", size, pick_or_null(*locations))
        for workflow in ("busy", "calm", "only-catalog")
        for job_type in ("gate", "merge")
        for name, size in (("a.zip", 5000), ("b.zip", 3_000_000_000), ("c.zip", 5000))
    ]
    archive = {"job_dumps": dumps, "file_transfers": transfers, "worker_nodes": workers}
    for rows in archive.values():
        rows += rng.sample(rows, len(rows) // 10) + rows[:1] * 30
        rng.shuffle(rows)
    return {**archive, "input_catalog": catalog}


def _generate_csv_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    rows_by_file = {
        "file_transfer.csv": [row[:1] + row[2:] for row in tables["file_transfers"]],
        "worker_nodes.csv": tables["worker_nodes"],
        "db_dump.csv": tables["job_dumps"],
        "catalog.csv": tables["input_catalog"] * 3,
    }
    lines = []
    for file_name, rows in rows_by_file.items():
        for workflow, *values in rows:
            fields = ["" if value is None else str(value) for value in values]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(CSV_INVALID_VALUES)
            line = (" " if file_name == "db_dump.csv" else ",").join(fields)
            line = rng.choice(CSV_MALFORMED_LINES) if rng.random() < 0.1 else line
            lines.append((workflow, file_name, len(lines) + 1, line))
    return lines
