"""The conversion of workflow submissions, as one lazily built plan.

``Conversion`` wires the operators together once, so every intermediate
table (cells, steps, verdicts, graphs) is available to the jobs and reports
and is computed from the same plan. The per-submission rows are written to a
new folder of the shared storage and read back, because the rejects, the graph
tables and the results all read them. Reports that share a conversion share
these rows; used in a ``with`` statement, it removes them at the end.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgraph import config
from formgraph.operators import answers as A
from formgraph.operators import diagrams as D
from formgraph.operators import graph as G
from formgraph.operators import steps as S
from formgraph.operators import submissions as U
from formgraph.session import remove_dir, run_dir
from formgraph.sources.tables import FormTables


class Conversion:
    """Convert the form's submissions that have a header.

    ``cutoff`` (epoch seconds) keeps only headers changed at or after it;
    ``None`` converts the whole history. ``sids`` optionally restricts the
    run to a DataFrame of submission ids (a backlog, a micro-batch).
    ``marker_parent`` says which field of a step allows branch markers behind it.
    """

    def __init__(self, tables: FormTables, cutoff: int | None = None, sids: DataFrame | None = None,
                 as_of: dt.datetime = config.DEFAULT_AS_OF, base_dir: str = config.DEFAULT_BASE_DIR,
                 form_id: str = config.FORM_ID, marker_parent: str = "step_type"):
        self.tables = tables
        self.cutoff = cutoff
        self.sids = sids
        self.as_of = as_of
        self.base_dir = base_dir
        self.form_id = form_id
        self.marker_parent = marker_parent
        self._folder: str | None = None

    # -- per-submission rows ----------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        h = self.tables.headers
        if self.sids is not None:
            h = h.join(self.sids.select("sid").distinct(), "sid", "left_semi")
        return h

    @cached_property
    def cells(self) -> DataFrame:
        """One row per considered submission with its ``cells`` array."""
        return A.submission_cells(self.tables.answers, self.headers, self.cutoff, self.form_id,
                                 narrow=self.cutoff is not None or self.sids is not None)

    @cached_property
    def _classified_rows(self) -> DataFrame:
        return S.with_classified(S.with_prepared(S.with_metadata(self.cells)), self.tables.role_rules)

    @cached_property
    def submissions(self) -> DataFrame:
        """Metadata, steps and verdict of every submission."""
        rows = S.with_steps(self._classified_rows, self.tables.type_rules)
        rows = U.with_verdict(U.with_positions(rows), self.marker_parent)
        rows = rows.drop("cells", "prepared", "classified")
        self._folder = run_dir(rows.sparkSession, "conversion")
        rows.write.parquet(self._folder)
        return rows.sparkSession.read.schema(rows.schema).parquet(self._folder)

    def __enter__(self) -> "Conversion":
        return self

    def __exit__(self, *_) -> None:
        """Remove the written rows; what was read from this conversion can't be read again."""
        if self._folder:
            remove_dir(self.tables.answers.sparkSession, self._folder)
            self._folder = None
            del self.submissions

    @property
    def metadata(self) -> DataFrame:
        return S.metadata_table(S.with_metadata(self.cells))

    @property
    def prepared(self) -> DataFrame:
        return S.prepared_table(S.with_prepared(self.cells))

    @property
    def classified(self) -> DataFrame:
        return S.classified_table(self._classified_rows)

    @property
    def role_lists(self) -> DataFrame:
        return S.role_lists_table(self._classified_rows)

    @property
    def steps(self) -> DataFrame:
        return S.steps_table(self.submissions)

    # -- verdicts ----------------------------------------------------------
    @property
    def rejects(self) -> DataFrame:
        return self.submissions.where(F.col("reason").isNotNull()).select("sid", "reason")

    @property
    def accepted(self) -> DataFrame:
        return self.submissions.where(F.col("reason").isNull())

    @property
    def accepted_steps(self) -> DataFrame:
        return S.steps_table(self.accepted)

    # -- graphs ------------------------------------------------------------
    @cached_property
    def graph(self) -> DataFrame:
        return G.with_graph(self.accepted)

    @cached_property
    def diagrams(self) -> DataFrame:
        return D.with_diagrams(self.graph)

    def nodes(self) -> DataFrame:
        return G.graph_nodes(self.graph)

    def edges(self) -> DataFrame:
        return G.graph_edges(self.graph)

    def reachable(self) -> DataFrame:
        return G.reachable_nodes(self.graph)

    def flowchart_text(self) -> DataFrame:
        return self.graph.select("sid", D.flowchart_text_expr().alias("text"))

    def diagram_svg(self) -> DataFrame:
        return D.with_layout(self.graph).select("sid", D.diagram_svg_expr().alias("svg"))

    # -- results -----------------------------------------------------------
    def result_records(self, load_timestamp: F.Column | None = None, stamp: str | None = None, by: F.Column | None = None) -> DataFrame:
        """Result-table rows of the accepted submissions, dealt to tasks ``by`` a column while they are small, before they are drawn."""
        graph = self.graph if by is None else G.with_graph(self.accepted.repartition(by))
        stamp = stamp or config.path_stamp(self.as_of)
        if load_timestamp is None:
            load_timestamp = F.timestamp_seconds(F.lit(config.as_epoch(self.as_of)))
        path = F.concat(F.lit(self.base_dir + "workflow_"), F.col("sid").cast("string"), F.lit(f"_{stamp}.svg"))
        return D.with_layout(graph).select(
            "changed_date",
            "sid",
            "workflow_name",
            F.col("submit_as").alias("submitted_by"),
            F.col("your_role").alias("submitted_by_role"),
            D.svg_payload(D.diagram_svg_expr()).alias("decoded_data"),
            path.alias("saved_path"),
            "implemented",
            load_timestamp.alias("load_timestamp"),
        )
