"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.samples import make_arrow_table, frame

DOCS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    """Generate `num_words` random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(ASCII_LOWERCASE_TABLE)


# Nulls, empty and very long texts, unusual characters, duplicate rows and duplicate ids.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (None, generate_text("unnamed", 60)),
    (None, None),
    (9004, generate_text("twice", 60)),
    (9004, generate_text("twice", 60)),
    (9005, generate_text("one", 55)),
    (9005, generate_text("other", 55)),
    (9006, "\n".join(generate_text(f"long {line}", 40) for line in range(800))),
    (
        9007,
        "ÉCOLE İstanbul\u00a0\U0001f600 \x00 a\x0bb\x1cc <|endoftext|> e\u0301 ΟΔΟΣ it's",
    ),
    (-9008, "word"),
    (2**63 - 1, "x" * 30_000),
]


def create_docs_df(spark, rows):
    return frame(spark, rows, DOCS_SCHEMA).repartition(3)


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def runs_without_python_stages(spark, action):
    """Check that `action` runs at least one query and that none of its physical plans has a Python stage."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_recent_executions():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(i)
            for i in range(max(0, executions.size() - 100), executions.size())
        ]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    plans = [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]
    return plans and not any(re.search("Python|Pandas|InArrow", plan) for plan in plans)
