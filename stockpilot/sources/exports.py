"""Exports that carry the source system's own column names.

Columns are found by name, whatever their order: the trimmed name exactly,
else ignoring case; accents count.  A missing column reads as blank text, and
columns without a meaning here are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.operators import stock
from stockpilot.sources import csv_lines
from stockpilot.sources.tables import STOCK_TEXT_COLUMNS

# Column names of the order export; a second balance column gets "_1".
ORDER_EXPORT_NAMES = {
    "company": "Minha Empresa (Nome Fantasia)",
    "stage": "Etapa",
    "order_date": "Data de Inclusão",
    "category": "Categoria",
    "seller": "Vendedor",
    "customer": "Cliente (Nome Fantasia)",
    "order_id": "PEDIDO",
    "project": "Projeto",
    "description": "Descrição Produtos",
    "note": "obs",
    "qty": "QTDE PEDIDO",
    "on_hand": "SALDO ATUAL",
    "on_hand_1": "SALDO ATUAL_1",
    "pending_total": "TOTAL DE PEDIDOS PENDENTES",
    "inbound": "envase pendente",
    "bottles": "FRASCOS",
    "fill_flag": "envasar",
    "qty_sold": "QTDE VENDIDA",
}

# Column names of the stock export.
STOCK_EXPORT_NAMES = {
    "company": "Minha Empresa (Nome Fantasia)",
    "code": "Código do Produto",
    "description": "Descrição do Produto",
    "brand": "Marca",
    "model": "Modelo",
    "family": "Família de Produto",
    "period": "Período",
    "on_hand": "SALDO ATUAL",
    "future_stock": "Estoque Futuro",
    "outbound": "PENDENTE SAIDA",
    "inbound": "PENDENTE ENTRADA",
    "sales": "VENDAS (-)",
    "min_stock": "ESTOQUE MINIMO",
    "purchase_need": "NECESSIDADE COMPRA",
    "unit_cost": "CMC",
    "painted": "QTDE PINTADOS",
    "bottles": "QTDE FRASCOS",
}


def load_order_exports(lines: DataFrame) -> DataFrame:
    """Order lines from CSV exports with the source system's headers, parsed
    and cleaned like any other order CSV."""
    return csv_lines.load_order_csv(lines, names=ORDER_EXPORT_NAMES)


def named_columns(export: DataFrame, names: dict[str, str]) -> DataFrame:
    """`row_seq` and the stock columns of one export, found by `names`."""
    held = [c.strip() for c in export.columns]
    lowered = [c.lower() for c in held]
    # Names may differ in case only, so the columns are addressed by position.
    by_place = export.toDF(*[f"c{i}" for i in range(len(held))])

    def found(column: str) -> int | None:
        name = names.get(column)
        if name in held:
            return held.index(name)
        return lowered.index(name.lower()) if name and name.lower() in lowered else None

    places = {column: found(column) for column in STOCK_TEXT_COLUMNS}
    return by_place.select(F.col(f"c{held.index('row_seq')}").alias("row_seq"), *[
        (F.lit("") if at is None else F.col(f"c{at}")).alias(column) for column, at in places.items()])


def load_stock_exports(exports: list[DataFrame], terms: tuple[str, ...] = stock.MATERIAL_FAMILY_TERMS) -> DataFrame:
    """One consolidated stock row per product key from exports in different
    layouts.  `row_seq` orders the rows of all exports together."""
    return stock.load_stock(reduce(DataFrame.unionByName, [named_columns(e, STOCK_EXPORT_NAMES) for e in exports]), terms)
