"""Scan deliveries and look up the schemas declared in their manifests."""

from pyspark.sql.types import StructType

from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.runtime.concurrency import run_jobs_concurrently
from ledgerdock.sources.csv_file import CsvFile
from ledgerdock.sources.csv_scan import CsvScan
from ledgerdock.sources.landing import LandingSource, get_data_files
from ledgerdock.sources.manifest import Manifest, ManifestScan


class DeclaredDeliveries:
    """Scanned data files and usable manifests for any number of delivery folders."""

    def __init__(self, source: LandingSource, rules: LoadRules = DEFAULT_RULES):
        files = get_data_files(source)
        self.scan, manifests = run_jobs_concurrently(
            source.spark,
            lambda: CsvScan(source, files),
            lambda: ManifestScan(source, bare_numeric=rules.bare_numeric).manifests(),
        )
        self.manifests: list[Manifest] = [
            manifest for manifest in manifests if manifest.usable
        ]
        self._tables = {
            manifest.folder_date: manifest.tables for manifest in self.manifests
        }

    def schema_of(self, file: CsvFile) -> StructType | None:
        """Return the file's table schema from its folder's manifest, or None if undeclared."""
        return self._tables.get(file.folder_date, {}).get(file.table_name)
