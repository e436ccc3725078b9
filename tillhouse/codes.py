"""Status codes, identifiers and display templates used by the shop's source systems."""

# payment_status values for successful and failed payments.
PAYMENT_SUCCEEDED = "1602"
PAYMENT_FAILED = "1603"

# is_sale value for a product that can be ordered.
ON_SALE = "1"

# order_status values for cancelled, finished and refund-requested orders.
ORDER_CANCELLED = "1003"
ORDER_FINISHED = "1004"
REFUND_REQUESTED = "1005"

# is_ordered value for an item that is still in the cart.
STILL_IN_CART = "0"

# Categories (parent_code) in the code dictionary.
PAYMENT_TYPES = "11"
ACTIVITY_TYPES = "31"
COUPON_TYPES = "32"
COUPON_RANGES = "33"

# Templates for customer-facing benefit descriptions, keyed by activity type and coupon type.
ACTIVITY_BENEFIT_TEMPLATES = {
    "3101": "满{condition_amount}元减{benefit_amount}元",
    "3102": "满{condition_num}件打{benefit_discount} 折",
    "3103": "打{benefit_discount}折",
}
COUPON_BENEFIT_TEMPLATES = {
    "3201": "满{condition_amount}元减{benefit_amount}元",
    "3202": "满{condition_num}件打{benefit_discount} 折",
    "3203": "减{benefit_amount}元",
}

# page_id values referenced by business logic.
HOME_PAGE = "home"
SEARCH_PAGE = "search"
PRODUCT_PAGE = "good_detail"
CART_PAGE = "cart"
ORDER_PLACED_PAGE = "order_placed"
PAYMENT_PAGE = "payment"
REGISTER_PAGE = "register"

# item_type values for pages whose item is a SKU ID or a search keyword.
SKU_ITEM = "sku_id"
KEYWORD_ITEM = "keyword"
