"""Deployment settings: per-site options of the dispatch feeds and run folders.

Sites differ only by configuration, never by code. A dispatch site may
declare a shift cutoff (shifts at or before it predate the site's current
dispatch system and are ignored) and whether its status events carry their
own id as the reporting ``Source_Id``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SiteOptions:
    """Options of one dispatch site, keyed by its lower-case site code."""

    shift_cutoff: int | None = None
    status_source_id: bool = False


@dataclass(frozen=True)
class DispatchSettings:
    """Options for all dispatch sites plus the application label to stamp."""

    sites: dict[str, SiteOptions] = field(default_factory=dict)
    app: str = "DISPATCH"

    @classmethod
    def from_mapping(cls, config: dict) -> "DispatchSettings":
        """Settings from a plain mapping (e.g. parsed JSON):
        ``{"app": "DISPATCH", "sites": {"<site>": {"shift_cutoff": 171231003,
        "status_source_id": true}}}``."""
        sites = {name: SiteOptions(shift_cutoff=o.get("shift_cutoff"),
                                   status_source_id=bool(o.get("status_source_id", False)))
                 for name, o in (config.get("sites") or {}).items()}
        return cls(sites=sites, app=config.get("app", "DISPATCH"))

    def cutoff_sites(self) -> dict[str, int]:
        return {s: o.shift_cutoff for s, o in self.sites.items() if o.shift_cutoff is not None}

    def source_id_sites(self) -> list[str]:
        return sorted(s for s, o in self.sites.items() if o.status_source_id)


# The production configuration of the five dispatch sites: granite_ridge only
# reports shifts after 171231003 (its system went live then), and copper_bend
# keeps the status event id as Source_Id.
DEFAULT_DISPATCH = DispatchSettings(
    sites={
        "granite_ridge": SiteOptions(shift_cutoff=171231003),
        "copper_bend": SiteOptions(status_source_id=True),
    }
)

# Default application labels of the three feed families.
CYCLE_APP = "CYCLE"
EXTRACT_APP = "EXTRACT"

# Sites whose rows the extract system tags in SRC_System.
EXTRACT_SITES = ("NORTH_PIT", "RED_HILL")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered as the
    context's checkpoint folder.

    Jobs that cut lineage or write intermediate tables put them here. On a
    local master with no setting, a fresh folder is created so that
    single-machine runs work; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="haulkit-ckpt-")
        sc.setCheckpointDir(root)
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/haulkit-runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def curated_root(spark: SparkSession, name: str) -> str:
    """Where jobs keep curated tables between runs: folder ``name`` under the setting
    ``spark.haulkit.curated.dir``, which executors must share. Without it, each run starts afresh in a folder of its own."""
    root = spark.conf.get("spark.haulkit.curated.dir", None)
    return f"{root.rstrip('/')}/{name}" if root else new_run_dir(spark, name)
