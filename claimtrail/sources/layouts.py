"""File formats and column-to-header mappings for each kind of input file."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """The format and column mapping for one kind of input file.

    Attributes:
        required: Column -> source header. The file is rejected if any of these is missing.
        optional: Column -> source header. The column is null if its header is missing.
        workbook: Whether the file is an .xlsx workbook rather than delimited text.
        sheet: The sheet to read, or None for the first sheet.
        variants: First header in a file -> column mapping overrides for that variant.
        withheld: Headers excluded from pass-through to reports. None disables pass-through.
    """

    required: Mapping[str, str] = field(default_factory=dict)
    optional: Mapping[str, str] = field(default_factory=dict)
    workbook: bool = False
    sheet: str | None = None
    variants: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    withheld: Collection[str] | None = None

    @property
    def headers(self) -> dict[str, str]:
        """The column -> source header mapping for all required and optional columns."""
        return {**self.required, **self.optional}


# Required headers for a write-off extract.
_WRITEOFF_HEADERS = {
    "folio": "CTECH_KEY",
    "type_code": "CTIPO",
    "state_code": "CESTADO",
    "cause": "Posible Causa",
    "destination": "XDESTINO",
    "reserved_at": "FECHA_RESERVA",
    "registered_at": "FECHA_REGISTRO",
    "location_id": "LOC_ID",
    "location_name": "LOC_NAME",
    "cost": "TOTAL_COSTO",
}

# Column -> source header for write-off columns that are not passed through to reports.
UNUSED_WRITEOFF_COLUMNS = {
    "notes": "TNOTAS",
    "operator_code": "COPERARIO",
    "form_number": "NFORMULARIO",
    "margin_flag": "BMARGEN",
    "state_name": "DESCESTADO",
    "sent_by": "USR_ENVIO",
    "sent_at": "FECHA_ENVIO",
    "voided_by": "USR_ANULADO",
    "voided_at": "FECHA_ANULADO",
    "type_name": "DESCTIPO",
    "cost_centre": "CCENT_COSTO_F",
    "sku": "PRD_LVL_CHILD",
    "location_id": "LOC_ID",
    "location_name": "LOC_NAME",
    "category_id": "PROD_CAT_ID",
    "category_name": "PROD_CAT_DESC",
    "location_group": "LOCAL_AGG",
    "unit_cost": "MF04_UNIT_CST",
    "brand_id": "PROD_BRAND_ID",
    "registered_by": "USR_REGISTRO",
    "reserved_by": "USR_RESERVA",
}

# Layouts by file kind, with headers and sheet names as exported by the source systems.
LAYOUTS = {
    "writeoffs": Layout(
        required=_WRITEOFF_HEADERS,
        optional={
            "upc": "PRD_UPC",
            "product_line": "linea",
            "quantity": "QF04_SHIP",
            "product_name": "PROD_NAME",
            "unit_cost": "MF04_UNIT_CST",
            "sku": "PRD_LVL_CHILD",
        },
        withheld=(
            *_WRITEOFF_HEADERS.values(),
            "PRD_UPC",
            "linea",
            *UNUSED_WRITEOFF_COLUMNS.values(),
        ),
    ),
    "tracking": Layout(
        workbook=True,
        sheet="DB",
        required={
            "folio": "CTECH_KEY",
            "case_id": "NFOLIO",
            "doc_type": "DOC_CONTABLE",
            "ledger_ref": "REF_SAP",
            "tracking_status": "ENVIADO_CONTABILIDAD",
        },
        optional={
            "carrier_name": "TRANSPORTADORA ",
            "sku": "REFERENCIA",
            "tracked_cost": "COSTO_TOTAL",
        },
    ),
    "closures": Layout(
        workbook=True,
        sheet="DB",
        required={"folio": "f4", "closure_status": "status_final"},
        optional={"case_id": "nfolio", "closed_at": "fecha_cierre"},
    ),
    "ledger": Layout(
        workbook=True,
        optional={
            "party_id": "Proveedor",
            "clearing_status": "Status compens.",
            "posted_at": "Fecha registr.diario",
            "entry_id": "Asiento contable",
            "posting_type": "Tp.asiento contable",
            "amount": "Importe (mon.soc.)",
            "clearing_entry": "Asiento compensación",
            "created_by": "AC creado por",
            "discount_base": "Base de descuento",
            "withholding_base": "Base reten.impuestos",
            "ledger_carrier": "Clave referen.3",
            "reference_key": "Clave referencia 1",
            "cleared_at": "Fecha compensación",
            "tax_code": "Ind.impuestos",
            "billed_revenue": "Ingresos facturados",
            "party_name": "Nombre del proveedor",
            "account_number": "Número de cuenta",
            "town": "Población",
            "ledger_ref": "Referencia",
            "invoice_ref": "Referencia a factura",
            "payment_ref": "Referencia de pago",
            "item_text": "Texto partida",
        },
        variants={"Cliente": {"party_id": "Cliente", "party_name": "Nombre de deudor"}},
    ),
    "cases": Layout(
        required={
            "case_id": "NRO_F11",
            "case_created_at": "FECHA_CREACION",
            "case_owner": "PROPIETARIO",
            "case_state": "ESTADO",
            "case_service": "SERVICIO",
            "case_group": "GRUPO",
            "case_cost": "TOTAL_COSTO",
        },
    ),
    "returns": Layout(
        required={"return_id": "nro_devolucion", "location_id": "local"},
        optional={
            "returned_at": "fecha",
            "upc": "upc",
            "quantity": "cantidad",
            "cost": "costo",
            "reason": "motivo",
        },
        withheld=(
            "nro_devolucion",
            "local",
            "fecha",
            "upc",
            "cantidad",
            "costo",
            "motivo",
        ),
    ),
    "unsupported": Layout(workbook=True, required={"return_id": "Nro Devolucion"}),
}
