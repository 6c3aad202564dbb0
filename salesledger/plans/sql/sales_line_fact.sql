WITH {{current_orders}}
{{sales_lines}}
