-- The export's column names, in file order.
list_transform([
    'order_id', 'order_date', 'status', 'item_id', 'sku', 'qty_ordered', 'price', 'value',
    'discount_amount', 'total', 'category', 'payment_method', 'bi_st', 'cust_id', 'year',
    'month', 'ref_num', 'Name Prefix', 'First Name', 'Middle Initial', 'Last Name', 'Gender',
    'age', 'full_name', 'E Mail', 'Customer Since', 'SSN', 'Phone No. ', 'Place Name',
    'County', 'City', 'State', 'Zip', 'Region', 'User Name', 'Discount_Percent'
], lambda name: lower(name))
