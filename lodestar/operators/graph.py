"""Prerequisite-graph operators, for every question or task at once.

Graphs are two DataFrames: tasks (``task_id``) and edges (``src, dst``: src must
be done before dst). Iterative algorithms run one Spark join per hop or level
and hand every new layer to a ``save`` callback, which cuts the lineage
(``checkpoint()`` into the shared checkpoint folder by default, or a table the
caller can resume from). No graph or group is ever collected to the driver:
the only driver values are emptiness checks that end the loops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import scratch_path

Save = Callable[[DataFrame, str], DataFrame]

# Over how many keys the tasks of one label are spread when components are joined.
LABEL_COPIES = 16


def checkpoint_save(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint (survives executor loss)."""
    return df.checkpoint(eager=True)


def table_save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    A checkpoint keeps what Spark inferred about the columns, and a loop that joins
    and filters its own result multiplies that until planning takes longer than the
    work. A table read back starts without it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_graph(tasks: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct edges whose two ends are listed tasks; self-loops and cycles kept."""
    ids = tasks.select("task_id")
    distinct = edges.select("src", "dst").distinct()
    with_src = distinct.join(ids.withColumnRenamed("task_id", "src"), on="src", how="left_semi")
    return with_src.join(ids.withColumnRenamed("task_id", "dst"), on="dst", how="left_semi").select("src", "dst")


def valid_questions(questions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Questions whose start and goal are both tasks."""
    ids = tasks.select("task_id")
    parsed = questions.where(F.col("start_id").isNotNull() & F.col("goal_id").isNotNull())
    with_start = parsed.join(ids.withColumnRenamed("task_id", "start_id"), on="start_id", how="left_semi")
    with_goal = with_start.join(ids.withColumnRenamed("task_id", "goal_id"), on="goal_id", how="left_semi")
    return with_goal.select("question_id", "start_id", "goal_id")


def bfs_layers(
    edges: DataFrame,
    sources: DataFrame,
    *,
    max_hops: int | None = None,
    targets: DataFrame | None = None,
    save: Save = checkpoint_save,
    resume: list[DataFrame] | None = None,
) -> DataFrame:
    """Fewest-edge distance from each group's source to every reachable node.

    ``sources``: ``group, node`` (one start per group). ``edges``: ``src, dst``,
    followed from src to dst. Returns ``group, node, hop``. With ``targets``
    (``group, node``), a group stops expanding once a target is reached, which
    is all that shortest paths to that target need. ``resume`` holds saved
    layers of an earlier, stopped run (hop 0 first); expansion continues after
    the last of them.
    """
    edges = save(edges.select("src", "dst"), "bfs_edges")
    if targets is not None:
        targets = save(targets.select("group", "node"), "targets")
    layers = list(resume) if resume else [save(sources.select("group", "node", F.lit(0).alias("hop")), "layer_0")]
    visited = layers[0]
    for layer in layers[1:]:
        visited = visited.unionByName(layer)
    done = None
    if targets is not None:
        done = visited.join(targets, on=["group", "node"], how="left_semi").select("group").distinct()
    frontier = layers[-1]
    hop = len(layers) - 1
    while max_hops is None or hop < max_hops:
        active = frontier if done is None else frontier.join(done, on="group", how="left_anti")
        step = active.join(edges, active["node"] == edges["src"]).select("group", F.col("dst").alias("node"))
        fresh = step.distinct().join(visited, on=["group", "node"], how="left_anti")
        fresh = save(fresh.select("group", "node", F.lit(hop + 1).alias("hop")), f"layer_{hop + 1}")
        if fresh.isEmpty():
            break
        hop += 1
        visited = visited.unionByName(fresh)
        if done is not None:
            reached = fresh.join(targets, on=["group", "node"], how="left_semi").select("group")
            done = done.unionByName(reached)
        frontier = fresh
    return visited


def shortest_paths(
    edges: DataFrame,
    questions: DataFrame,
    *,
    max_hops: int = 10,
    save: Save = checkpoint_save,
    resume: list[DataFrame] | None = None,
) -> DataFrame:
    """All fewest-edge paths from start to goal: ``question_id, hops, path``.

    Forward BFS gives each node's hop; paths are then enumerated backwards from
    the goal along edges that lower the hop by one, so only real answers are
    ever built and cycles cannot lengthen a path.
    """
    questions = save(questions.select("question_id", "start_id", "goal_id"), "questions")
    sources = questions.select(F.col("question_id").alias("group"), F.col("start_id").alias("node"))
    targets = questions.select(F.col("question_id").alias("group"), F.col("goal_id").alias("node"))
    layers = bfs_layers(edges, sources, max_hops=max_hops, targets=targets, save=save, resume=resume)
    goal_hops = layers.join(targets, on=["group", "node"], how="inner")
    partial = goal_hops.select(
        "group", "node", "hop", F.col("hop").alias("hops"), F.array(F.col("node")).alias("path")
    )
    partial = save(partial, "walk_0")
    finished = partial.where(F.col("hop") == 0)
    pending = partial.where(F.col("hop") > 0)
    step_no = 0
    while not pending.isEmpty():
        step_no += 1
        back = pending.join(edges, pending["node"] == edges["dst"]).select(
            "group", F.col("src").alias("node"), (F.col("hop") - 1).alias("hop"), "hops", "path"
        )
        on_layer = back.join(layers, on=["group", "node", "hop"], how="left_semi")
        extended = save(on_layer.withColumn("path", F.concat(F.array("node"), "path")), f"walk_{step_no}")
        finished = finished.unionByName(extended.where(F.col("hop") == 0))
        pending = extended.where(F.col("hop") > 0)
    return finished.select(F.col("group").alias("question_id"), F.col("hops").cast("int").alias("hops"), "path")


def reachable(edges: DataFrame, questions: DataFrame, *, save: Save = checkpoint_save) -> DataFrame:
    """Every task reachable from each question's start, with the fewest hops."""
    sources = questions.select(F.col("question_id").alias("group"), F.col("start_id").alias("node"))
    layers = bfs_layers(edges, sources, save=save)
    return layers.select(
        F.col("group").alias("question_id"), F.col("node").alias("task_id"), F.col("hop").cast("int").alias("hops")
    )


def ancestors(edges: DataFrame, *, save: Save = checkpoint_save) -> DataFrame:
    """Transitive closure: ``task_id, ancestor_id, hops`` (fewest edges, >= 1)."""
    edges = save(edges.select("src", "dst"), "closure_edges")
    known = save(
        edges.select(F.col("dst").alias("task_id"), F.col("src").alias("ancestor_id")).distinct().withColumn(
            "hops", F.lit(1)
        ),
        "closure_1",
    )
    frontier = known
    hops = 1
    while True:
        step = frontier.join(edges, frontier["ancestor_id"] == edges["dst"]).select(
            "task_id", F.col("src").alias("ancestor_id")
        )
        fresh = step.distinct().join(known, on=["task_id", "ancestor_id"], how="left_anti")
        fresh = save(fresh.withColumn("hops", F.lit(hops + 1)), f"closure_{hops + 1}")
        if fresh.isEmpty():
            break
        hops += 1
        known = known.unionByName(fresh)
        frontier = fresh
    return known.select("task_id", "ancestor_id", F.col("hops").cast("int").alias("hops"))


def cyclic_core(edges: DataFrame, *, save: Save = checkpoint_save) -> DataFrame:
    """Edges left once tasks without a prerequisite or a successor are removed again and again.

    Every cycle stays whole, and so does what lies between two cycles.
    """
    core = save(edges.select("src", "dst"), "core_0")
    count, rounds = core.count(), 0
    while True:
        rounds += 1
        follows = core.select(F.col("dst").alias("src")).distinct()
        precedes = core.select(F.col("src").alias("dst")).distinct()
        inner = core.join(follows, on="src", how="left_semi").join(precedes, on="dst", how="left_semi")
        core = save(inner.select("src", "dst"), f"core_{rounds}")
        left = core.count()
        if left == count:
            return core
        count = left


def cycle_groups(edges: DataFrame) -> DataFrame:
    """``task_id, cycle_id``: tasks on a directed cycle and the smallest id of their strongly connected group.

    Every task learns the smallest task that leads to it and the smallest it leads
    to. If both are the same, that is the smallest of its group. Tasks of one group
    always learn the same two, so edges between others are no part of a cycle and
    go, and the search is repeated on what is left. Work and storage grow with the
    edges, never with the pairs of tasks that reach each other. A large graph with
    few cycles is best cut down to its ``cyclic_core`` first.
    """
    core = edges.select("src", "dst")
    groups = core.select(F.col("src").alias("task_id"), F.col("src").alias("cycle_id")).limit(0)
    while not core.isEmpty():
        before = [F.struct(F.lit(0).alias("side"), F.col(end).alias("id")) for end in ("src", "dst")]
        after = [F.struct(F.lit(1).alias("side"), F.col(end).alias("id")) for end in ("dst", "src")]
        steps = core.select(
            F.inline(F.array(*[F.struct(a.alias("src"), b.alias("dst")) for a, b in (before, after)]))
        )
        nodes = steps.select(F.explode(F.array("src", "dst")).alias("task_id")).distinct()
        learnt = _smallest_origins(nodes, steps, table_save).groupBy(F.col("task_id.id").alias("task_id")).agg(
            F.struct(*[F.min(F.when(F.col("task_id.side") == n, F.col("label.id"))).alias(f"end_{n}") for n in (0, 1)]).alias("ends")
        )
        learnt = table_save(learnt, "ends")
        same = core.join(learnt.withColumnsRenamed({"task_id": "src", "ends": "src_ends"}), "src").join(
            learnt.withColumnsRenamed({"task_id": "dst", "ends": "ends"}), "dst"
        ).where("src_ends = ends")
        same = table_save(same.select("src", "dst", "ends"), "same_ends")
        # An edge within the group is what puts a lone task on a cycle.
        settled = same.where("ends.end_0 = ends.end_1")
        groups = groups.unionByName(
            settled.select(F.explode(F.array("src", "dst")).alias("task_id"), F.col("ends.end_0").alias("cycle_id")).distinct()
        )
        core = same.where("ends.end_0 != ends.end_1").select("src", "dst")
    return groups


def cycle_breaks(edges: DataFrame) -> DataFrame:
    """``src, dst, cycle_id``: edges without which no cycle is left, none of them dropped needlessly.

    In every group of tasks that reach one another, the edges into one entry task
    go. What is left of the group falls apart into smaller groups, which are
    treated alike, all at once. The entry of a smaller group is a task that a kept
    edge from outside leads to, so each entry still reaches its whole group in the
    end: any dropped edge that is put back closes a cycle. Of the possible
    entries, one with the fewest edges to drop is taken, then the smallest.
    ``edges`` must be distinct.
    """
    left = cyclic_core(edges, save=table_save).withColumn("cycle_id", F.lit(None).cast("long"))
    dropped = left.limit(0)
    first = True
    while True:
        groups = table_save(cycle_groups(left), "groups")
        if groups.isEmpty():
            return dropped
        ends = {end: groups.withColumnsRenamed({"task_id": end, "cycle_id": f"{end}_group"}) for end in ("src", "dst")}
        placed = left.join(ends["dst"], "dst").join(ends["src"], "src", "left")
        placed = placed.withColumn("inside", F.coalesce(F.col("src_group") == F.col("dst_group"), F.lit(False)))
        incoming = placed.groupBy("dst_group", "dst").agg(F.count_if("inside").alias("cost"), F.count_if(~F.col("inside")).alias("entries"))
        entries = incoming if first else incoming.where("entries > 0")
        entry = entries.groupBy("dst_group").agg(F.min(F.struct("cost", "dst"))["dst"].alias("entry"))
        inner = placed.where("inside").join(entry, "dst_group").select(
            "src", "dst", F.coalesce("cycle_id", "dst_group").alias("cycle_id"), (F.col("dst") == F.col("entry")).alias("drop")
        )
        inner = table_save(inner, "inner")
        dropped = dropped.unionByName(inner.where("drop").drop("drop"))
        left = inner.where("not drop").drop("drop")
        first = False


def dependency_levels(
    nodes: DataFrame, edges: DataFrame, by: Sequence[str] = (), *, save: Save = checkpoint_save
) -> DataFrame:
    """Longest prerequisite chain ending at each node, level by level (Kahn).

    ``nodes``: ``*by, task_id``; ``edges``: ``*by, src, dst`` between those nodes.
    A node gets level L in the round its last prerequisite got level L - 1, so
    its level is 1 + the largest prerequisite level. Nodes on or downstream of a
    cycle never run out of prerequisites and keep a NULL level.
    """
    keys = [*by]
    edges = save(edges.select(*keys, "src", "dst"), "level_edges")
    indegree = edges.groupBy(*keys, "dst").agg(F.count(F.lit(1)).alias("remaining")).withColumnRenamed(
        "dst", "task_id"
    )
    frontier = save(
        nodes.select(*keys, "task_id").join(indegree, on=[*keys, "task_id"], how="left_anti").withColumn(
            "level", F.lit(0)
        ),
        "level_0",
    )
    assigned = frontier
    pending = save(indegree, "pending_0")
    level = 0
    while not frontier.isEmpty():
        level += 1
        done_now = frontier.select(*keys, F.col("task_id").alias("src")).join(edges, on=[*keys, "src"])
        released = done_now.groupBy(*keys, "dst").agg(F.count(F.lit(1)).alias("released")).withColumnRenamed(
            "dst", "task_id"
        )
        updated = pending.join(released, on=[*keys, "task_id"], how="left").select(
            *keys, "task_id", (F.col("remaining") - F.coalesce(F.col("released"), F.lit(0))).alias("remaining")
        )
        updated = save(updated, f"pending_{level}")
        # Rows of the saved table: no second write per level.
        frontier = updated.where(F.col("remaining") == 0).select(*keys, "task_id", F.lit(level).alias("level"))
        pending = updated.where(F.col("remaining") > 0)
        assigned = assigned.unionByName(frontier)
    return nodes.select(*keys, "task_id").join(assigned, on=[*keys, "task_id"], how="left").select(
        *keys, "task_id", F.col("level").cast("int").alias("level")
    )


def _smallest_origins(nodes: DataFrame, steps: DataFrame, save: Save) -> DataFrame:
    """``task_id, label``: the smallest node that leads to each node along ``steps`` (``src, dst``), itself included.

    Each round a node takes the smallest label among those before it and its
    label's label, so labels travel along chains in few rounds.
    """
    steps = save(steps.where(F.col("src") != F.col("dst")).distinct(), "steps")
    labels = save(nodes.select("task_id", F.col("task_id").alias("label")), "labels_0")
    rounds = 0
    while True:
        rounds += 1
        from_neighbours = steps.join(labels, steps["src"] == labels["task_id"]).select(
            F.col("dst").alias("task_id"), "label"
        )
        # Each label in use is looked up once. One label can be that of nearly all
        # nodes, so its row is copied and the nodes are dealt over the copies.
        used = labels.select("label").distinct()
        hop = labels.where(F.col("label") < F.col("task_id")).select(
            F.col("task_id").alias("label"), F.col("label").alias("jump")
        ).join(used, on="label", how="left_semi")
        hop = hop.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1))))
        dealt = labels.withColumn("copy", F.pmod(F.hash("task_id"), F.lit(LABEL_COPIES)))
        jumped = dealt.join(hop, on=["label", "copy"]).select("task_id", F.col("jump").alias("label"))
        # Only nodes have a label of their own; ends of steps that are no nodes drop out.
        proposals = labels.withColumn("own", F.col("label")).unionByName(
            from_neighbours.unionByName(jumped), allowMissingColumns=True
        )
        updated = proposals.groupBy("task_id").agg(F.min("label").alias("label"), F.min("own").alias("own"))
        updated = save(updated.where("own is not null"), f"labels_{rounds}")
        labels = updated.select("task_id", "label")
        if updated.where("label < own").isEmpty():
            return labels


def weak_components(tasks: DataFrame, edges: DataFrame, *, save: Save = checkpoint_save) -> DataFrame:
    """Smallest task id connected to each task by edges taken without direction."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return _smallest_origins(tasks, both, save).select("task_id", F.col("label").alias("component_id"))


def simple_paths(edges: DataFrame, questions: DataFrame, *, save: Save = checkpoint_save) -> DataFrame:
    """Every path from start to goal that visits no task twice: ``question_id, hops, path``.

    Paths grow by one edge a round, and only along edges from whose end the goal
    can still be reached. Outside of cycles every path that is begun is therefore
    an answer. A path may use no task twice, so cycles cannot make it endless.
    """
    edges = save(edges.select("src", "dst"), "edges")
    questions = save(questions.select("question_id", "start_id", "goal_id"), "questions")
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    goals = questions.select(F.col("question_id").alias("group"), F.col("goal_id").alias("node"))
    useful = bfs_layers(backwards, goals, save=save).select("group", F.col("node").alias("dst"))
    useful = save(useful.join(edges, "dst").select("group", "src", "dst"), "useful_edges")
    begun = questions.select(
        F.col("question_id").alias("group"), "goal_id", F.col("start_id").alias("src"), F.array("start_id").alias("path")
    )
    growing = save(begun, "paths_0")
    finished = growing.where(F.col("src") == F.col("goal_id"))
    hops = 0
    while not growing.isEmpty():
        hops += 1
        longer = growing.where(F.col("src") != F.col("goal_id")).join(useful, ["group", "src"])
        longer = longer.where(~F.array_contains("path", F.col("dst")))
        longer = longer.select("group", "goal_id", F.col("dst").alias("src"), F.concat("path", F.array("dst")).alias("path"))
        growing = save(longer, f"paths_{hops}")
        finished = finished.unionByName(growing.where(F.col("src") == F.col("goal_id")))
    return finished.select(F.col("group").alias("question_id"), (F.size("path") - 1).alias("hops"), "path")


def longest_chains(
    nodes: DataFrame, edges: DataFrame, by: Sequence[str] = (), *, save: Save = checkpoint_save
) -> DataFrame:
    """``*by, task_id, chain``: the longest prerequisite chain that ends at each node.

    ``nodes``: ``*by, task_id, level`` as ``dependency_levels`` gives them. The
    longest chain to a node comes from a prerequisite one level below it. Of
    equally long chains the one with the smaller id at the first difference wins,
    which is the smallest array. Nodes without a level have no chain.
    """
    keys = [*by]
    nodes = save(nodes.where("level is not null").select(*keys, "task_id", "level"), "chain_nodes")
    above = nodes.select(*keys, F.col("task_id").alias("dst"), "level")
    below = nodes.select(*keys, F.col("task_id").alias("src"), F.col("level").alias("src_level"))
    steps = edges.join(above, [*keys, "dst"]).join(below, [*keys, "src"]).where("level = src_level + 1")
    steps = save(steps.select(*keys, "src", "dst", "level"), "chain_steps")
    frontier = nodes.where("level = 0").select(*keys, "task_id", F.array("task_id").alias("chain"))
    found, level = frontier, 0
    while not frontier.isEmpty():
        level += 1
        longer = frontier.withColumnRenamed("task_id", "src").join(steps.where(F.col("level") == level), [*keys, "src"])
        best = longer.groupBy(*keys, F.col("dst").alias("task_id")).agg(F.min("chain").alias("chain"))
        frontier = save(best.withColumn("chain", F.concat("chain", F.array("task_id"))), f"chains_{level}")
        found = found.unionByName(frontier)
    return found


def _acyclic_order(edges: DataFrame, save: Save) -> DataFrame:
    """``task_id, rank, cycle_id``: ranks that rise along every edge outside of a cycle.

    Tasks on one cycle share its id and a rank. Only what lies on or behind a
    cycle is looked at twice.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("task_id")).distinct()
    levels = save(dependency_levels(ends, edges, save=save), "levels")
    free = levels.where("level is not null").select("task_id", F.col("level").alias("rank"), F.lit(None).cast("long").alias("cycle_id"))
    stuck = levels.where("level is null").select("task_id")
    if stuck.isEmpty():
        return free
    rest = edges.join(stuck.select(F.col("task_id").alias("src")), "src", "left_semi")
    cycles = save(cycle_groups(cyclic_core(rest, save=save)), "cycles")
    member = stuck.join(cycles, "task_id", "left").select(
        "task_id", "cycle_id", F.coalesce("cycle_id", "task_id").alias("unit")
    )
    member = save(member, "units")
    unit = {end: member.select(F.col("task_id").alias(end), F.col("unit").alias(f"{end}_unit")) for end in ("src", "dst")}
    between = rest.join(unit["src"], "src").join(unit["dst"], "dst").where("src_unit != dst_unit")
    between = between.select(F.col("src_unit").alias("src"), F.col("dst_unit").alias("dst")).distinct()
    later = dependency_levels(member.select(F.col("unit").alias("task_id")).distinct(), between, save=save)
    top = free.agg(F.max("rank")).first()[0]
    later = later.select(F.col("task_id").alias("unit"), (F.col("level") + (0 if top is None else top + 1)).alias("rank"))
    return free.unionByName(member.join(later, "unit").select("task_id", "rank", "cycle_id"))


def without_implied_edges(edges: DataFrame, *, save: Save = checkpoint_save) -> DataFrame:
    """Edges that no longer path replaces; edges with an end on a cycle are all kept.

    An edge a -> b is implied if b can also be reached from a by more steps. Every
    task in between ranks above a, so the search runs backwards from b and stops
    below the lowest-ranking prerequisite still in question. It never builds the
    closure of the graph: a task with one prerequisite is not searched at all.
    """
    edges = save(edges.select("src", "dst"), "edges")
    order = save(_acyclic_order(edges, save), "order")
    rank = {end: order.select(F.col("task_id").alias(end), F.col("rank").alias(f"{end}_rank"), F.col("cycle_id").alias(f"{end}_cycle")) for end in ("src", "dst")}
    ranked = save(edges.join(rank["src"], "src").join(rank["dst"], "dst"), "ranked_edges")
    # Only an edge that skips a rank can have a longer path beside it.
    open_edges = save(
        ranked.where("src_cycle is null and dst_cycle is null and dst_rank > src_rank + 1").select("src", "dst", "src_rank"), "open_0"
    )
    implied = open_edges.select("src", "dst").limit(0)
    floor = open_edges.groupBy("dst").agg(F.min("src_rank").alias("floor"))
    steps = ranked.select(F.col("dst").alias("node"), F.col("src").alias("next"), F.col("src_rank").alias("next_rank"))
    # ``dst``: the task a search began at; ``node``: a task that must precede it.
    seen = ranked.join(floor, "dst").where("src_rank > floor").select("dst", F.col("src").alias("node"))
    frontier = seen = save(seen, "before_1")
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        reached = frontier.join(steps, "node").join(floor, "dst").where("next_rank >= floor")
        reached = save(reached.select("dst", F.col("next").alias("node"), "next_rank", "floor").distinct(), f"reached_{hops}")
        hits = reached.select("dst", F.col("node").alias("src")).join(open_edges, ["src", "dst"], "left_semi")
        implied = implied.unionByName(hits.select("src", "dst"))
        # Tasks at the floor have been checked; nothing below them can matter.
        fresh = reached.where("next_rank > floor").select("dst", "node").join(seen, ["dst", "node"], "left_anti")
        frontier = save(fresh, f"before_{hops}")
        seen = seen.unionByName(frontier)
    return edges.join(implied.distinct(), ["src", "dst"], "left_anti")
