"""Explicit input table schemas. Schema inference is not used, so `007` stays a string."""

QUEUE_LOG_SCHEMA = "message_id bigint, sent_at timestamp, received_at timestamp"

INPUT_SCHEMAS = {
    "manifests": "job_id string, manifest string, uploaded_at timestamp",
    "web_texts": "url string, content binary, error string, fetched_at timestamp",
    "http_answers": (
        "answer_id bigint, url string, status int, failure string, "
        "headers array<struct<name string, value string>>, delay_ms bigint, body binary"
    ),
    "job_messages": f"{QUEUE_LOG_SCHEMA}, body string",
    "task_messages": f"{QUEUE_LOG_SCHEMA}, body string",
    "worker_messages": f"{QUEUE_LOG_SCHEMA}, sender string, body string",
    "task_attempts": (
        "result_id bigint, job_id string, task_no int, attempt bigint, stored_at timestamp, "
        "output string, error string"
    ),
    "treebank": "tree_id bigint, genre string, bracket string",
    "documents": "doc_id bigint, text string, lang string",
    "grammar_rules": "rule_id bigint, lhs string, rhs array<string>, cost bigint",
    "lexicon": "entry_id bigint, word_key string, tag string, cost bigint",
    "tag_transitions": "previous string, tag string, cost bigint",
    "head_rules": "rule_id bigint, parent string, child string, priority int, from_right boolean",
    "dep_rules": (
        "rule_id bigint, parent string, head_label string, dep_label string, side string, "
        "relation string, priority int"
    ),
}
