WITH panel AS ($complete_product_panel)
$features_of_panel
