"""Rendered order documents agree with the reports they are built from."""

import os
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from conftest import data_root
from parcelworks.plans import exports, orders


def _money(value):
    return f"{Decimal(value or 0):,.2f}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_totals_and_enriched_lines(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    documents = {r.order_id: ElementTree.fromstring(r.document)
                 for r in exports.order_documents(spark, data_dir).collect()}
    totals = {r.order_id: r for r in orders.export_order_totals(spark, data_dir).collect()}
    assert set(documents) == set(totals)
    lines = {}
    cohort_ids = set(totals)
    enriched = orders.enriched_order_lines(spark, data_dir).collect()
    raw = {(r.order_id, r.line_no): r for r in orders.export_cohort_lines(spark, data_dir).collect()}
    for r in enriched:
        if r.order_id in cohort_ids:
            lines.setdefault(r.order_id, []).append(r)
    for order_id, doc in documents.items():
        assert doc.find("order/order_id").text == order_id
        assert doc.find("order/grand_total_inc").text == _money(totals[order_id].order_total)
        assert doc.find("payment/payment_amount").text == _money(totals[order_id].order_total)
        products = doc.findall("products/product")
        expected = sorted(lines.get(order_id, []), key=lambda r: r.line_no)
        assert len(products) == len(expected) == totals[order_id].line_count
        for element, line in zip(products, expected):
            source = raw[(order_id, line.line_no)]
            assert (element.find("reference").text or "") == (line.sku or "")
            assert (element.find("barcode").text or "") == line.barcode
            assert (element.find("title").text or "") == (line.title or "")
            assert element.find("quantity").text == str(source.quantity)
            assert (element.find("price_inc").text or "") == (_money(source.amount) if source.amount is not None
                                                              else "")
            assert (element.find("attribute_summary").text or "") == line.attribute_summary
            assert element.find("line").text == source.product_id
