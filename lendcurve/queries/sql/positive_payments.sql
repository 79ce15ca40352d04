SELECT * FROM cleaned_installments WHERE payment_amount > 0
