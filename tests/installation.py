"""A minimal deployment for end-to-end tests of the CLI."""

import json

from pyspark.sql import functions as F

from tallylake.cli import main
from tallylake.operations.history import RUN_LOG, PIPELINE_STEP
from tallylake.sources.lake import Lake
from tests.support import HEADER, collect_tuples


class FakeDeployment:
    """A test deployment with a landing directory, a lake root, and a synthetic type list and FX rate response."""

    def __init__(self, spark, folder, env="dev"):
        self.folder = folder
        self.lake = Lake(spark, f"{folder}/lakes/{env}", env)
        self.lake_options = ["--root", f"{folder}/lakes", "--env", env]
        (folder / "landing").mkdir()
        (folder / "types.csv").write_text(
            "txn_type,direction,can_be_fraud,description\nPAYMENT,out,true,Paid\n"
        )

    def land(self, file_name, *lines):
        (self.folder / "landing" / file_name).write_text("\n".join([HEADER, *lines]))

    def land_rates(self):
        rates = dict.fromkeys(["2024-12-31", "2025-01-03"], {"USD": 1.5, "GBP": 0.8})
        response = {
            "response_id": 1,
            "fetched_at": "2025-01-04T00:00:00Z",
            "start_date": "2024-12-23",
            "end_date": "2025-01-03",
            "http_status": 200,
            "payload": json.dumps({"base": "EUR", "rates": rates}),
        }
        (self.folder / "rates.jsonl").write_text(json.dumps(response))

    def command(self, *args):
        return main([*map(str, args), *self.lake_options])

    def run(self):
        inputs = {
            "--landing": "landing",
            "--rate-responses": "rates.jsonl",
            "--txn-types": "types.csv",
        }
        return self.command(
            "daily-run",
            *(f"{option}={self.folder / name}" for option, name in inputs.items()),
        )

    def log(self, *columns):
        return collect_tuples(
            self.lake[RUN_LOG]
            .read()
            .orderBy("finished_at", F.col("step") == PIPELINE_STEP),
            *columns,
        )
