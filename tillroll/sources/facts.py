"""The shared fact table: one table that loads, merges and reports all use.

The table is made of *parts*, Parquet folders that are written once and never changed. A published
*state* says which parts count, and which source files no longer count in them. The source file is
the unit of change: a delivery that replaces or corrects something brings whole files.

* A change writes the rows of its own files as a new part. What earlier parts hold of these files
  is withdrawn by name, not rewritten.
* An existing Parquet table can be the first part, where it lies.
* Giving back a replaced file takes its name off the list.

Readers see a change all at once, with the new state. A state is published under the next number, so
where two writers start from the same state only one succeeds; the other gets a
:class:`ConflictError` and may try again on top of the new state.

Reading scans the parts that count. Only those that have lost files are compared with the list of
withdrawn ones, which has a row per replaced file. It is broadcast, so that reading moves no sales.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import kept_seconds, path_join, run_id
from tillroll.sources.files import Folder

FACT_SCHEMA = (
    "id bigint, transaction_id bigint, source_file string, customer_name string, product_name string, "
    "quantity int, price decimal(10,2), sale_date date, created_at timestamp"
)
PSEUDONYM = "pseudonym string"
WITHDRAWN_SCHEMA = "part string, source_file string"


class ConflictError(RuntimeError):
    """Another writer has published a state since this one was read."""


@dataclass(frozen=True)
class State:
    """What the table holds after a change.

    ``incomplete`` names the parts that have lost source files, listed in the table at
    ``withdrawn``. ``next_id`` is above every id ever used. ``progress`` is what jobs remember,
    ``kept`` the numbers of earlier states that they still need.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    incomplete: list[str] = field(default_factory=list)
    withdrawn: str | None = None
    next_id: int = 1
    progress: dict = field(default_factory=dict)
    kept: dict = field(default_factory=dict)

    def paths(self) -> set[str]:
        """All folders that reading this state needs."""
        return {*self.parts, *([self.withdrawn] if self.withdrawn else [])}


class FactTable:
    """A table of sales under ``root`` that changes by whole source files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    # -- reading ---------------------------------------------------------------------
    def state(self, number: int | None = None) -> State:
        """The newest published state or that of ``number``; an empty one before the first."""
        if number is None:
            names = [n for n in self.folder.names("states") if n.endswith(".json")]
            number = int(names[-1][:-5]) if names else 0
        return State(**json.loads(self.folder.read_text(_state_file(number)))) if number else State()

    def read(self, state: State | None = None, pseudonyms: bool = False) -> DataFrame:
        """The sales of ``state``, by default the newest.

        ``pseudonyms`` adds the column that stands for the customer in sales without a name.
        """
        state = state or self.state()
        schema = f"{FACT_SCHEMA}, {PSEUDONYM}" if pseudonyms else FACT_SCHEMA
        whole = [p for p in state.parts if p not in state.incomplete]
        rows = self._stored(*whole, schema=schema) if whole else self.spark.createDataFrame([], schema)
        if state.incomplete:
            withdrawn = F.broadcast(self._withdrawn(state))
            others = self._tagged(state.incomplete, schema).join(withdrawn, ["part", "source_file"], "left_anti")
            rows = rows.unionByName(others.select(*rows.columns))
        return rows

    @contextmanager
    def reading(self) -> Iterator[DataFrame]:
        """The newest sales for a long read: their files stay until the block ends."""
        state = self.state()
        with self.folder.hold(state.paths()):
            yield self.read(state)

    def _stored(self, *paths: str, schema: str = FACT_SCHEMA) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _tagged(self, parts: list[str], schema: str = FACT_SCHEMA) -> DataFrame:
        """The rows of several parts, withdrawn ones too, with the part they lie in."""
        return reduce(DataFrame.unionByName, [self._stored(p, schema=schema).withColumn("part", F.lit(p)) for p in parts])

    def _withdrawn(self, state: State) -> DataFrame:
        if state.withdrawn:
            return self.spark.read.schema(WITHDRAWN_SCHEMA).parquet(state.withdrawn)
        return self.spark.createDataFrame([], WITHDRAWN_SCHEMA)

    # -- changing --------------------------------------------------------------------
    def start_with(self, table: str) -> FactTable:
        """Make the Parquet table at ``table`` the first part, unless something is published already."""
        if not self.state().number:
            self._publish(State(parts=[table], next_id=self._highest_id(table) + 1))
        return self

    def put_files(self, rows: DataFrame, state: State, **progress) -> State:
        """Publish ``rows`` in place of all sales of their source files, on top of ``state``.

        Only these rows are written; new ones bring ids from ``state.next_id`` on. Columns that the
        table doesn't have are stored with the part alone.
        """
        part = self._write(rows, "parts")
        names = self._stored(part).select("source_file").distinct()
        if names.isEmpty():
            return self.remember(state, **progress)
        if state.parts:
            held = self._tagged(state.parts).select("part", "source_file").distinct().join(names, "source_file", "left_semi")
            state = self._withdraw(state, self._withdrawn(state).unionByName(held.select("part", "source_file")).distinct())
        next_id = max(state.next_id, self._highest_id(part) + 1)
        return self.remember(replace(state, parts=[*state.parts, part], next_id=next_id), **progress)

    def add_rows(self, rows: DataFrame, state: State, **progress) -> State:
        """Publish ``rows`` next to all sales of ``state``, also those of the same source files."""
        part = self._write(rows, "parts")
        next_id = max(state.next_id, self._highest_id(part) + 1)
        return self.remember(replace(state, parts=[*state.parts, part], next_id=next_id), **progress)

    def replace_all(self, rows: DataFrame, state: State, **progress) -> State:
        """Publish ``rows`` as the whole table, on top of ``state``."""
        part = self._write(rows, "parts")
        next_id = max(state.next_id, self._highest_id(part) + 1)
        return self.remember(replace(state, parts=[part], incomplete=[], withdrawn=None, next_id=next_id), **progress)

    def take_back(self, names: DataFrame, state: State, to: State, **progress) -> State:
        """Publish the source files ``names`` as they were in the earlier state ``to``.

        Nothing is written but the list of withdrawn files: rows that ``to`` had of these files
        count again, unchanged, and all later ones are withdrawn.
        """
        names = names.select("source_file").distinct()
        others = self._withdrawn(state).join(names, "source_file", "left_anti")
        later = [p for p in state.parts if p not in to.parts]
        lists = [others, self._withdrawn(to).join(names, "source_file", "left_semi")]
        if later:
            lists.append(self._tagged(later).select("part", "source_file").distinct().join(names, "source_file", "left_semi"))
        listed = reduce(DataFrame.unionByName, [x.select("part", "source_file") for x in lists])
        return self.remember(self._withdraw(state, listed.distinct()), **progress)

    def remember(self, state: State, **progress) -> State:
        """Publish ``state`` with what a job wants to remember."""
        return self._publish(replace(state, progress=state.progress | progress))

    def keep_state(self, state: State, **numbers: int | None) -> State:
        """Publish ``state`` with earlier states that a job needs, by a name each; None lets one go."""
        return self._publish(replace(state, kept={k: n for k, n in (state.kept | numbers).items() if n is not None}))

    def _withdraw(self, state: State, listed: DataFrame) -> State:
        path = self._write(listed, "withdrawn")
        incomplete = [r[0] for r in self.spark.read.schema(WITHDRAWN_SCHEMA).parquet(path).select("part").distinct().collect()]
        return replace(state, withdrawn=path if incomplete else None, incomplete=sorted(incomplete))

    def _highest_id(self, path: str) -> int:
        return self._stored(path).agg(F.max("id")).first()[0] or 0

    def _write(self, rows: DataFrame, kind: str) -> str:
        return self.folder.write(rows, path_join(kind, run_id()))

    def _publish(self, state: State) -> State:
        state = replace(state, number=state.number + 1)
        if not self.folder.publish_text(_state_file(state.number), json.dumps(asdict(state))):
            raise ConflictError(f"another writer has published state {state.number} of {self.folder.root}")
        return state

    # -- clean-up --------------------------------------------------------------------
    def remove_unused(self, at_once: bool = False) -> list[str]:
        """Remove folders that no state of late needs and no reader holds; return those left to others.

        A state counts as of late for the time that ``spark.tillroll.keepReplacedMinutes`` sets after
        another has replaced it, or not at all with ``at_once``. Only what this process has written is removed.
        """
        newest = self.state().number
        needed = self.state().paths()
        for number in self.state().kept.values():
            needed |= self.state(number).paths()
        for number in range(newest - 1, 0, -1):
            if at_once or self.folder.modified(_state_file(number + 1)) < time.time() - kept_seconds(self.spark):
                break
            needed |= self.state(number).paths()
        stored = {path_join(self.folder.root, kind, n) for kind in ("parts", "withdrawn") for n in self.folder.names(kind)}
        return self.folder.remove(sorted(stored - needed))


def _state_file(number: int) -> str:
    return f"states/{number:010d}.json"
