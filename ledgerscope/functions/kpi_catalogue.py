"""The KPI catalogue: for every business domain and every goal, the indicators worth a place on a board.

An entry names the indicator, how its column is aggregated, the unit, and the column names that mean it, best first.
Entries stand in order of priority."""

from __future__ import annotations

_REVENUE = ("Total revenue", "sum", "currency", ("revenue", "sales", "turnover", "net amount", "amount"))
_PROFIT = ("Total profit", "sum", "currency", ("profit", "net income", "earnings"))
_MARGIN = ("Average margin", "mean", "percent", ("profit margin", "margin"))
_ORDER_VALUE = ("Average order value", "mean", "currency", ("order value", "basket", "revenue", "sales"))
_ORDERS = ("Orders", "nunique", "count", ("order", "invoice", "transaction"))
_CUSTOMERS = ("Customers", "nunique", "count", ("customer", "client", "buyer"))
_UNITS = ("Units sold", "sum", "count", ("units", "quantity", "qty"))
_CHURN = ("Churn", "mean", "percent", ("churn", "churn rate", "cancelled"))
_RETENTION = ("Retention", "mean", "percent", ("retention", "retention rate", "renewal rate"))
_LIFETIME = ("Lifetime value", "mean", "currency", ("lifetime value", "ltv", "clv"))
_ACQUISITION = ("Cost per new customer", "mean", "currency", ("acquisition cost", "cac", "cpa"))
_DEFECTS = ("Defect rate", "mean", "percent", ("defect rate", "defect", "scrap", "reject"))
_DOWNTIME = ("Downtime", "sum", "count", ("downtime", "downtime hours", "idle hours"))
_YIELD = ("Yield", "mean", "percent", ("yield", "oee", "efficiency"))
_TRANSIT = ("Average delivery time", "mean", "count", ("delivery days", "transit days", "lead time", "cycle time"))
_ON_TIME = ("On-time share", "mean", "percent", ("on time", "ontime"))
_FREIGHT = ("Freight cost", "sum", "currency", ("freight cost", "shipping cost", "freight"))
_SHIPMENTS = ("Shipments", "nunique", "count", ("shipment", "consignment", "delivery"))

DOMAIN_KPIS = {
    "SaaS": (("Monthly recurring revenue", "sum", "currency", ("mrr", "recurring revenue")),
             ("Annual recurring revenue", "sum", "currency", ("arr",)), _CHURN, _ACQUISITION, _LIFETIME, _RETENTION,
             ("Subscriptions", "nunique", "count", ("subscription", "account")), ("Active users", "sum", "count", ("active users", "seats"))),
    "Retail": (_REVENUE, _PROFIT, _UNITS, _ORDER_VALUE, ("Average unit price", "mean", "currency", ("unit price", "price")),
               ("Average discount", "mean", "percent", ("discount",)), ("Products", "nunique", "count", ("sku", "product", "item")),
               _CUSTOMERS, _MARGIN, ("Categories", "nunique", "count", ("category",)), ("Stores", "nunique", "count", ("store", "branch"))),
    "Sales": (_REVENUE, _PROFIT, _ORDERS, _ORDER_VALUE, _CUSTOMERS, _UNITS, _MARGIN,
              ("Average discount", "mean", "percent", ("discount",)), ("Deals", "nunique", "count", ("deal", "opportunity"))),
    "Marketing": (("Ad spend", "sum", "currency", ("spend", "ad spend", "budget")), ("Conversions", "sum", "count", ("conversions", "leads", "signups")),
                  ("Attributed revenue", "sum", "currency", ("attributed revenue", "revenue")), ("Clicks", "sum", "count", ("clicks",)),
                  ("Impressions", "sum", "count", ("impressions", "reach", "views")), ("Average click-through rate", "mean", "percent", ("ctr", "click rate")),
                  ("Average conversion rate", "mean", "percent", ("conversion rate", "cvr")), ("Return on spend", "mean", "ratio", ("roas", "roi")),
                  _ACQUISITION, ("Campaigns", "nunique", "count", ("campaign",)), ("Channels", "nunique", "count", ("channel", "medium"))),
    "Finance": (_REVENUE, ("Total expenses", "sum", "currency", ("expenses", "cost", "spend")), _PROFIT, _MARGIN,
                ("Closing balances", "sum", "currency", ("balance", "value")), ("Accounts", "nunique", "count", ("account", "portfolio", "ledger")),
                ("Average risk score", "mean", "score", ("risk", "risk score", "credit rating"))),
    "HR": (("Employees", "nunique", "count", ("employee", "staff", "worker")), ("Attrition", "mean", "percent", ("attrition", "attrition rate", "resigned")),
           ("Average salary", "mean", "currency", ("salary", "wage", "pay")), ("Average tenure", "mean", "count", ("tenure", "service years")),
           ("Average age", "mean", "count", ("age",)), ("Satisfaction", "mean", "score", ("satisfaction", "engagement")),
           ("Departments", "nunique", "count", ("department", "division", "team"))),
    "Logistics": (_SHIPMENTS, _FREIGHT, _TRANSIT, _ON_TIME, ("Weight shipped", "sum", "count", ("weight",)),
                  ("Origins", "nunique", "count", ("origin", "warehouse")), ("Destinations", "nunique", "count", ("destination",))),
    "Healthcare": (("Patients", "nunique", "count", ("patient",)), ("Average stay", "mean", "count", ("stay", "stay days", "los")),
                   ("Readmissions", "mean", "percent", ("readmission", "readmission rate")), ("Treatment cost", "sum", "currency", ("treatment cost", "charge", "bill", "cost")),
                   ("Recovered", "mean", "percent", ("recovery", "recovery rate")), ("Diagnoses", "nunique", "count", ("diagnosis", "icd"))),
    "Education": (("Students", "nunique", "count", ("student", "learner", "pupil")), ("Average score", "mean", "score", ("score", "grade", "gpa", "marks")),
                  ("Attendance", "mean", "percent", ("attendance", "attendance rate")), ("Pass rate", "mean", "percent", ("pass rate", "passed")),
                  ("Completion", "mean", "percent", ("completion", "completion rate")), ("Courses", "nunique", "count", ("course", "subject", "class"))),
    "Manufacturing": (("Output", "sum", "count", ("output", "production", "units", "quantity")), _DEFECTS, _DOWNTIME, _YIELD,
                      ("Material cost", "sum", "currency", ("material cost", "cost")), ("Machines", "nunique", "count", ("machine", "line"))),
    "Telecom": (("Subscribers", "nunique", "count", ("subscriber", "msisdn", "customer")), _CHURN, _RETENTION,
                ("Revenue per user", "mean", "currency", ("arpu", "charges", "revenue", "bill")), _LIFETIME,
                ("Data used", "sum", "count", ("data usage", "usage")), ("Call minutes", "sum", "count", ("call minutes", "minutes"))),
}

GOAL_KPIS = {
    "Revenue growth": (_REVENUE, ("Growth rate", "mean", "percent", ("growth rate", "growth")), _ORDER_VALUE, _UNITS, _PROFIT, _ORDERS),
    "Financial performance": (_PROFIT, _MARGIN, _REVENUE, ("Total cost", "sum", "currency", ("cost", "expenses", "cogs")), _FREIGHT),
    "Customer insight": (_CUSTOMERS, _CHURN, _RETENTION, _LIFETIME, ("Active users", "sum", "count", ("active users",)),
                         ("Satisfaction", "mean", "score", ("satisfaction", "nps", "rating"))),
    "Forecasting": (_REVENUE, _UNITS, _ORDERS, ("Recurring revenue", "sum", "currency", ("mrr", "arr"))),
    "Marketing performance": DOMAIN_KPIS["Marketing"],
    "Operations": (("Output", "sum", "count", ("output", "production", "quantity", "units")), _ON_TIME, _TRANSIT, _DEFECTS, _DOWNTIME, _YIELD),
    "Supply chain": (_SHIPMENTS, _FREIGHT, _TRANSIT, _ON_TIME, ("Stock on hand", "sum", "count", ("stock", "inventory")),
                     ("Suppliers", "nunique", "count", ("supplier", "vendor"))),
}

#: Words at the end of a column name that state a unit or a form rather than what is measured.
QUALIFIERS = ("id", "code", "number", "no", "key", "name", "total", "sum", "pct", "percent", "usd", "inr", "eur", "kg", "rs")
#: Qualifiers of columns that name things; these are counted, never added up.
IDENTIFIERS = ("id", "code", "number", "no", "key", "name")
