"""DuckDB SQL fragments shared by the reference queries that cross-check the Spark results.

The reference queries favour readability over speed and share no code or constants with the Spark implementation.
"""

WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SYSTEM_PROMPT = "'Bạn là một bác sĩ am hiểu kiến thức y tế.'"
BOS_TOKEN = "'<|begin_of_text|>'"
IS_COMPLETE = """(question IS NOT NULL AND answer IS NOT NULL AND topic IS NOT NULL
    AND asked_month IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND collected_at IS NOT NULL)"""
MONTH_TEXT = """CASE WHEN asked_month BETWEEN -23628 AND 96359
    THEN printf('%04d-%02d', (asked_month + 23640) // 12, (asked_month + 23640) % 12 + 1) END"""


def words(text: str) -> str:
    return f"len(regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+'))"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def strip_tags(text: str) -> str:
    return rf"regexp_replace({text}, '<[^>\n]*>', '', 'g')"


def spaced(text: str) -> str:
    return trim_whitespace(f"replace({text}, chr(10), ' ')")


def glued(text: str) -> str:
    return trim_whitespace(f"replace({text}, chr(10), '')")


def clean_text(text: str) -> str:
    return spaced(strip_tags(text))


def quartiles(value: str) -> str:
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return ", ".join(
        f"quantile_cont({value}::DOUBLE, {p}) AS {name}"
        for name, p in probabilities.items()
    )


def box(value: str) -> str:
    return f"{quartiles(value)}, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"


def fence(side: str, value: str, table: str) -> str:
    return f"(SELECT {side}_fence FROM (SELECT {box(value)} FROM {table} WHERE isfinite({value}::DOUBLE)))"


def clip_to_fences(value: str, table: str) -> str:
    """Return SQL that clips `value` to the IQR fences of the column with the same name in `table`."""
    lower = fence("lower", value, table)
    upper = fence("upper", value, table)
    return f"""CASE WHEN isnan({value}::DOUBLE) THEN {value}
        WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"""


def messages(question: str, answer: str) -> str:
    return f"""CASE WHEN {question} IS NOT NULL AND {answer} IS NOT NULL THEN [
        {{'role': 'system', 'content': {SYSTEM_PROMPT}}},
        {{'role': 'user', 'content': {question}}},
        {{'role': 'assistant', 'content': {answer}}}] END"""


def header(role: str) -> str:
    return (
        f"'<|start_header_id|>' || {role} || '<|end_header_id|>' || chr(10) || chr(10)"
    )


def body(content: str) -> str:
    return f"{trim_whitespace(content)} || '<|eot_id|>'"


def prompt(instruction: str, question: str) -> str:
    parts = [
        BOS_TOKEN,
        header("'system'"),
        body(instruction),
        header("'user'"),
        body(question),
        header("'assistant'"),
    ]
    return " || ".join(parts)


def rendered(pairs: str) -> str:
    """Return a subquery that adds the training `text` and `answer_start` columns to `pairs`."""
    prompt_sql = prompt(SYSTEM_PROMPT, "question")
    return f"(SELECT *, {prompt_sql} || {body('answer')} AS text, length({prompt_sql}) AS answer_start FROM {pairs})"


def tokens(table: str, key: str) -> str:
    """Return a subquery with one row per token in `table`: `key`, 1-based `place`, `token_id` and `start` offset.

    Sorting pieces in descending order puts each before its prefixes, so the first match is the longest.
    The regex is slow to compile, so it runs once over all texts, joined with a Unicode noncharacter as delimiter.
    """
    return f"""(
        WITH pattern AS (
            SELECT '(?s)' || string_agg(regexp_escape(piece), '|' ORDER BY piece DESC) || '|.'
            FROM token_vocab),
        spans AS (
            SELECT {key}, text, length(text) AS size,
                (sum(size + 1) OVER (ORDER BY {key}) - size - 1)::BIGINT AS text_start
            FROM {table}),
        matched AS (
            SELECT regexp_extract_all(string_agg(text, chr(1114111) ORDER BY {key}), (FROM pattern)) AS found
            FROM spans),
        pieces AS (
            SELECT piece, (sum(length(piece)) OVER (ORDER BY number) - length(piece))::BIGINT AS piece_start
            FROM (SELECT unnest(found) AS piece, generate_subscripts(found, 1) AS number FROM matched)),
        owned AS (
            SELECT piece, piece_start, max(text_start) OVER (ORDER BY piece_start) AS text_start
            FROM pieces LEFT JOIN spans ON piece_start = text_start)
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY piece_start) AS place,
            coalesce(token_id, 1) AS token_id, (piece_start - text_start)::INT AS start
        FROM owned JOIN spans USING (text_start) LEFT JOIN token_vocab USING (piece)
        WHERE start < size)"""


def truncated_list_agg(value: str) -> str:
    """Return an aggregate over `tokens` that collects `value` in token order, up to the maximum sequence length."""
    return f"list({value} ORDER BY place) FILTER (place <= 1024)"


#: `firsts`: pairs deduplicated by question (keeping the first row), with their raw lengths.
DEDUPLICATED_PAIRS_CTE = f"""firsts AS (
    SELECT *, coalesce({words("question")}, 1) AS q_len, coalesce({words("answer")}, 1) AS a_len
    FROM qa_pairs QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1)"""

#: `winners`, `judged` and `prepared`: the main recipe's rows before clipping, after clipping and after filtering.
CLEAN_FIRST_CTES = f"""winners AS (
    SELECT row_id, question AS raw_question, {clean_text("question")} AS question, {clean_text("answer")} AS answer,
        {clean_text("topic")} AS topic, {MONTH_TEXT} AS month_text, {words(clean_text("answer"))} AS a_len, n_seen
    FROM (SELECT *, count(*) OVER (PARTITION BY question) AS n_seen FROM qa_pairs WHERE {IS_COMPLETE}
        QUALIFY row_number() OVER (PARTITION BY question ORDER BY row_id) = 1)),
judged AS (SELECT * REPLACE ({clip_to_fences("a_len", "winners")} AS a_len) FROM winners),
prepared AS (SELECT * FROM judged WHERE a_len > 3)"""

#: `filtered`: the output of the second recipe.
MEASURE_FIRST_CTES = f"""{DEDUPLICATED_PAIRS_CTE},
filtered AS (
    SELECT * FROM (
        SELECT row_id, {glued("question")} AS prompt, {glued(strip_tags("answer"))} AS response,
            {glued("topic")} AS topic, {MONTH_TEXT} AS month_text, rating,
            {clip_to_fences("q_len", "firsts")} AS q_len, {clip_to_fences("a_len", "firsts")} AS a_len
        FROM firsts)
    WHERE a_len > 3)"""

_CSV_RECORD_PATTERN = r"""'^("(?:[^"]|"")*"|[^,"\r\n]*),("(?:[^"]|"")*"|[^,"\r\n]*)$'"""


def _extract_csv_field(group_index: int) -> str:
    field = f"regexp_extract(raw_text, {_CSV_RECORD_PATTERN}, {group_index})"
    return f"""nullif(CASE WHEN {field} LIKE '"%' THEN replace({field}[2:-2], '""', '"') ELSE {field} END, '')"""


#: `records`: parsed CSV records with a validation status; `csv_pairs`: those with both a question and an answer.
CSV_RECORDS_CTES = f"""records AS (
    SELECT record_id, file_name, CASE WHEN regexp_matches(raw_text, {_CSV_RECORD_PATTERN}) THEN 'ok' ELSE 'bad' END AS status,
        {_extract_csv_field(1)} AS question, {_extract_csv_field(2)} AS answer
    FROM csv_records WHERE raw_text NOT IN ('', 'question,answer', chr(65279) || 'question,answer')),
csv_pairs AS (SELECT * FROM records WHERE question IS NOT NULL AND answer IS NOT NULL)"""

DATASET_PAIRS = (
    "(SELECT * FROM qa_dataset WHERE question IS NOT NULL AND answer IS NOT NULL)"
)
ANSWER_LABEL = "CASE WHEN start >= answer_start THEN token_id ELSE -100 END"

#: `evals` and `points`: the latest evaluation loss and training loss for each run and step.
LOG_POINTS_CTES = """evals AS (
    SELECT run_id, step, eval_loss FROM train_log WHERE eval_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY log_id DESC) = 1),
points AS (
    SELECT run_id, step, loss FROM train_log WHERE loss IS NOT NULL AND eval_loss IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY log_id DESC) = 1)"""
