"""The live backlog against one batch over all files. The tickets are invented."""

from __future__ import annotations

import os

import pytest

from civitas.sources.exports import read_export_folder
from civitas.streaming.backlog import area_counts, read_backlog, start_backlog

FILES = {
    "2024.csv": "DATA_DEMANDA;BAIRRO;GRUPOSERVICO_DESCRICAO;SITUACAO\n2024-01-02;Centro;PODA;PENDENTE\n2024-01-02;Centro;PODA;PENDENTE\n",
    "2023.csv": "SITUACAO;GRUPOSERVICO_DESCRICAO;BAIRRO;DATA_DEMANDA\nATENDIDA;PODA;centro ;2023-05-01\nATENDIDA;PODA;Norte;lixo\nCADASTRADA;PODA;Norte;2023-05-01\n",
    "late.csv": "DATA_DEMANDA;BAIRRO;GRUPOSERVICO_DESCRICAO;SITUACAO\n2019-01-02;Sul;PODA;ATENDIDA\n2019-01-02;Sul;PODA\n\n",
}


@pytest.mark.parametrize("waves", [[["2024.csv"], [], ["late.csv", "2023.csv"]], [["late.csv"], ["2023.csv", "2024.csv"]]])
def test_any_order_of_arrival_gives_the_batch_result(spark, scratch, waves):
    folder, output, progress = (os.path.join(scratch, name) for name in ("in", "out", "progress"))
    os.mkdir(folder)
    for wave in waves:
        for name in wave:
            with open(os.path.join(folder, name), "w", encoding="latin-1") as fh:
                fh.write(FILES[name])
        start_backlog(spark, folder, output, progress, max_files_per_trigger=1).awaitTermination()
    got = {tuple(row) for row in read_backlog(spark, output).collect()}
    assert got == {("CENTRO", 3, 2, 2 / 3 * 100), ("NORTE", 1, 1, 100.0), ("SUL", 1, 0, 0.0)}
    batch = {tuple(row) for row in area_counts(read_export_folder(spark, folder)).collect()}
    assert batch == {row[:3] for row in got}
