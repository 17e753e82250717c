"""Reference SQL (DuckDB dialect) stating what the task queries return.

Views are named like the raw tables (``task_list``, ``task_relations``,
``task_questions``). Reachability is a recursive CTE over (question, task,
hop) triples, capped where the query caps hops, so cycles terminate.
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n"


TASKS = """tokens AS (
  SELECT regexp_replace(unnest(string_split(task_ids, ',')), '^\\s+|\\s+$', '', 'g') AS token FROM task_list),
tasks AS (
  SELECT DISTINCT CAST(token AS BIGINT) AS task_id FROM tokens WHERE regexp_full_match(token, '[0-9]+'))"""

_REL = "\\s*([0-9]+)\\s*->\\s*([0-9]+)\\s*"

EDGES = f"""edges AS (
  SELECT TRY_CAST(regexp_extract(relation, '^{_REL}$', 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(relation, '^{_REL}$', 2) AS BIGINT) AS dst
  FROM task_relations WHERE regexp_full_match(relation, '{_REL}'))"""

GRAPH = """g AS (
  SELECT DISTINCT src, dst FROM edges
  WHERE src IN (SELECT task_id FROM tasks) AND dst IN (SELECT task_id FROM tasks))"""


def _label(pattern: str) -> str:
    value = f"regexp_replace(regexp_extract(question_text, '{pattern}', 1), '\\s+$', '')"
    return f"CASE WHEN regexp_full_match({value}, '[0-9]+') THEN TRY_CAST({value} AS BIGINT) END"


QUESTIONS = f"""questions AS (
  SELECT question_id,
         {_label('(?i)starting\\s+task\\s*:[ \\t]*([^\\r\\n]*)')} AS start_id,
         {_label('(?i)goal\\s+task\\s*:[ \\t]*([^\\r\\n]*)')} AS goal_id
  FROM task_questions),
vq AS (
  SELECT * FROM questions
  WHERE start_id IN (SELECT task_id FROM tasks) AND goal_id IN (SELECT task_id FROM tasks))"""

REACH = """reach(q, node, hop) AS (
  SELECT question_id, start_id, 0 FROM vq
  UNION
  SELECT r.q, e.dst, r.hop + 1 FROM reach r JOIN g e ON e.src = r.node WHERE r.hop < 10),
dist AS (SELECT q, node, min(hop) AS d FROM reach GROUP BY q, node),
goal_d AS (SELECT v.question_id AS q, d.d FROM vq v JOIN dist d ON d.q = v.question_id AND d.node = v.goal_id),
walks(q, node, hop, path) AS (
  SELECT v.question_id, v.start_id, 0, [v.start_id] FROM vq v JOIN goal_d gd ON gd.q = v.question_id
  UNION ALL
  SELECT w.q, e.dst, w.hop + 1, list_append(w.path, e.dst)
  FROM walks w JOIN g e ON e.src = w.node
  JOIN dist d ON d.q = w.q AND d.node = e.dst AND d.d = w.hop + 1
  JOIN goal_d gd ON gd.q = w.q WHERE w.hop < gd.d),
sp AS (
  SELECT w.q AS question_id, CAST(w.hop AS INTEGER) AS hops, w.path
  FROM walks w JOIN vq v ON v.question_id = w.q JOIN goal_d gd ON gd.q = w.q
  WHERE w.node = v.goal_id AND w.hop = gd.d)"""

PREREQS = """prereqs AS (SELECT dst AS task_id, list_sort(list(DISTINCT src)) AS prerequisites FROM g GROUP BY dst)"""

TASK_LIST_SCAN_SQL = _with(TASKS) + "SELECT task_id FROM tasks"

EDGE_LIST_SCAN_SQL = _with(EDGES) + "SELECT src, dst FROM edges"

QUESTION_SCAN_SQL = _with(TASKS, QUESTIONS) + "SELECT question_id, start_id, goal_id FROM questions"

TASK_GRAPH_SQL = _with(TASKS, EDGES, GRAPH) + "SELECT src, dst FROM g"

DIRECT_PREREQUISITES_SQL = _with(TASKS, EDGES, GRAPH, PREREQS) + "SELECT task_id, prerequisites FROM prereqs"

SHORTEST_PATHS_SQL = _with(TASKS, EDGES, GRAPH, QUESTIONS, REACH) + "SELECT * FROM sp"

PATH_VERTICES_SQL = _with(TASKS, EDGES, GRAPH, QUESTIONS, REACH) + """
SELECT question_id, path, CAST(i - 1 AS INTEGER) AS position, path[i] AS task_id
FROM sp, range(2, len(path) + 1) AS t(i)"""

ORDERING_COUNTS_SQL = _with(TASKS, EDGES, GRAPH, QUESTIONS, REACH, PREREQS) + """,
v AS (SELECT question_id, path, path[i] AS task_id FROM sp, range(2, len(path) + 1) AS t(i))
SELECT s.question_id, s.path,
       CAST(coalesce(product(factorial(CAST(len(p.prerequisites) AS INTEGER))), 1) AS BIGINT) AS ordering_count
FROM sp s LEFT JOIN v ON v.question_id = s.question_id AND v.path = s.path
LEFT JOIN prereqs p ON p.task_id = v.task_id
GROUP BY s.question_id, s.path"""

REACHABLE_TASKS_SQL = _with(TASKS, EDGES, GRAPH, QUESTIONS) + """,
r(q, node, hop) AS (
  SELECT question_id, start_id, 0 FROM vq
  UNION
  SELECT r.q, e.dst, r.hop + 1 FROM r JOIN g e ON e.src = r.node
  WHERE r.hop < (SELECT count(*) FROM tasks))
SELECT q AS question_id, node AS task_id, CAST(min(hop) AS INTEGER) AS hops FROM r GROUP BY q, node"""

TASK_ANCESTORS_SQL = _with(TASKS, EDGES, GRAPH) + """,
c(task_id, ancestor_id, hops) AS (
  SELECT dst, src, 1 FROM g
  UNION
  SELECT c.task_id, e.src, c.hops + 1 FROM c JOIN g e ON e.dst = c.ancestor_id
  WHERE c.hops < (SELECT count(*) FROM tasks))
SELECT task_id, ancestor_id, CAST(min(hops) AS INTEGER) AS hops FROM c GROUP BY task_id, ancestor_id"""

_ANCESTOR_CTE = """anc(task_id, ancestor_id) AS (
  SELECT dst, src FROM g
  UNION
  SELECT a.task_id, e.src FROM anc a JOIN g e ON e.dst = a.ancestor_id)"""

CYCLE_TASKS_SQL = _with(TASKS, EDGES, GRAPH, _ANCESTOR_CTE) + """
SELECT a.task_id, min(a.ancestor_id) AS cycle_id
FROM anc a JOIN anc b ON b.task_id = a.ancestor_id AND b.ancestor_id = a.task_id
WHERE a.task_id IN (SELECT task_id FROM anc WHERE task_id = ancestor_id)
GROUP BY a.task_id"""

REQUIRED_TASKS_SQL = _with(TASKS, EDGES, GRAPH, QUESTIONS, _ANCESTOR_CTE) + """
SELECT DISTINCT question_id, task_id FROM (
  SELECT v.question_id, a.ancestor_id AS task_id FROM vq v JOIN anc a ON a.task_id = v.goal_id
  WHERE a.ancestor_id = v.start_id OR NOT EXISTS (
    SELECT 1 FROM anc s WHERE s.task_id = v.start_id AND s.ancestor_id = a.ancestor_id)
  UNION ALL
  SELECT question_id, goal_id FROM vq)"""

TASK_COMPONENTS_SQL = _with(TASKS, EDGES, GRAPH) + """,
u AS (SELECT src AS a, dst AS b FROM g UNION SELECT dst, src FROM g),
cc(task_id, label) AS (
  SELECT task_id, task_id FROM tasks
  UNION
  SELECT u.b, cc.label FROM cc JOIN u ON u.a = cc.task_id)
SELECT task_id, min(label) AS component_id FROM cc GROUP BY task_id"""

VALIDATE_TASK_RELATIONS_SQL = _with(TASKS) + f""",
p AS (
  SELECT relation,
         CASE WHEN regexp_full_match(relation, '{_REL}')
              THEN TRY_CAST(regexp_extract(relation, '^{_REL}$', 1) AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(relation, '{_REL}')
              THEN TRY_CAST(regexp_extract(relation, '^{_REL}$', 2) AS BIGINT) END AS dst
  FROM task_relations),
r AS (
  SELECT relation, src, dst,
         CASE WHEN src IS NULL OR dst IS NULL THEN 'malformed'
              WHEN src NOT IN (SELECT task_id FROM tasks) OR dst NOT IN (SELECT task_id FROM tasks) THEN 'unknown_task'
              WHEN src = dst THEN 'self_loop' END AS reason
  FROM p),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY relation) AS pos FROM r WHERE reason IS NULL)
SELECT relation, src, dst, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT relation, src, dst, 'repeated' FROM ranked WHERE pos > 1"""

QUESTION_ANSWERS_SQL = _with(TASKS, EDGES, GRAPH, QUESTIONS, REACH, PREREQS) + """,
v AS (SELECT question_id, path, path[i] AS task_id FROM sp, range(2, len(path) + 1) AS t(i)),
oc AS (
  SELECT s.question_id, s.path, coalesce(product(factorial(CAST(len(p.prerequisites) AS INTEGER))), 1) AS n
  FROM sp s LEFT JOIN v ON v.question_id = s.question_id AND v.path = s.path
  LEFT JOIN prereqs p ON p.task_id = v.task_id GROUP BY s.question_id, s.path),
summary AS (
  SELECT s.question_id, min(s.hops) AS hops, count(*) AS path_count, CAST(sum(o.n) AS BIGINT) AS ordering_count
  FROM sp s JOIN oc o ON o.question_id = s.question_id AND o.path = s.path GROUP BY s.question_id)
SELECT q.question_id, q.start_id, q.goal_id,
       CASE WHEN q.start_id IS NULL OR q.goal_id IS NULL THEN 'unparsed'
            WHEN q.start_id NOT IN (SELECT task_id FROM tasks) OR q.goal_id NOT IN (SELECT task_id FROM tasks)
              THEN 'unknown_task'
            WHEN s.question_id IS NULL THEN 'unreachable' ELSE 'answered' END AS status,
       CAST(s.hops AS INTEGER) AS hops, s.path_count, s.ordering_count
FROM questions q LEFT JOIN summary s ON s.question_id = q.question_id"""


ALL_QUESTION_PATHS_SQL = _with(TASKS, EDGES, GRAPH, QUESTIONS) + """,
w(question_id, goal_id, path) AS (
  SELECT question_id, goal_id, [start_id] FROM vq
  UNION ALL
  SELECT w.question_id, w.goal_id, list_append(w.path, e.dst)
  FROM w JOIN g e ON e.src = w.path[-1]
  WHERE w.path[-1] <> w.goal_id AND NOT list_contains(w.path, e.dst))
SELECT question_id, CAST(len(path) - 1 AS INTEGER) AS hops, path FROM w WHERE path[-1] = goal_id"""

MINIMAL_TASK_GRAPH_SQL = _with(TASKS, EDGES, GRAPH, _ANCESTOR_CTE) + """,
cyclic AS (SELECT task_id FROM anc WHERE task_id = ancestor_id)
SELECT src, dst FROM g
WHERE src IN (FROM cyclic) OR dst IN (FROM cyclic)
   OR NOT EXISTS (SELECT 1 FROM anc a JOIN g e ON e.src = g.src AND e.dst = a.ancestor_id WHERE a.task_id = g.dst)"""
